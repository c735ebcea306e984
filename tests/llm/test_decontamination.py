"""Test benchmark decontamination on synthetic benchmark items and documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import BENCHMARK, DOCS, random_text, table
from tests.support import executed_plan, collect_sorted_rows
from tripyard.llm import decontamination, words
from tripyard.llm.decontamination import decontaminate, find_contamination
from tripyard.llm.queries import BENCHMARK_CONTAMINATION_SQL

ITEMS = [
    (2, "one two three four five"),
    (10, "Two, three; FOUR!"),
    (10, "short one"),
    (None, "no id here"),
    (7, None),
    (8, "?!"),
]


def test_reports_matched_spans_item_ids_and_clean_text(spark):
    rows = [
        (1, "Say: ONE two-three four. Done"),
        (2, "one two"),
        (3, "a short_one, no id here"),
        (4, None),
        (5, ""),
        (None, "three four"),
        (None, "five"),
    ]
    docs = corpora.with_conflicting_columns(table(spark, DOCS, rows))
    actual = find_contamination(docs, table(spark, BENCHMARK, ITEMS + ITEMS), window=3)
    assert collect_sorted_rows(
        actual, "doc_id", "n_words", "hit_spans", "clean_text", "item_ids"
    ) == [
        (1, 6, [(1, 5)], "Say: Done", ["10", "2"]),
        (2, 2, [], "one two", []),
        (3, 6, [(1, 6)], "a ", ["10"]),
        (4, 0, [], None, []),
        (5, 0, [], "", []),
        (None, 1, [], "five", []),
        (None, 2, [], "three four", []),
    ]
    corpora.assert_conflicting_columns_preserved(actual.collect())
    assert "Exchange" not in executed_plan(actual)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 500])
def test_matches_reference_sql_regardless_of_broadcast_size(spark, broadcast_bytes):
    rng = random.Random(3)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices("aAbé", k=rng.randint(min_words, max_words)))

    docs = table(spark, DOCS, [(n, make_text(0, 400)) for n in range(80)])
    benchmark = table(spark, BENCHMARK, [(n, make_text(5, 14)) for n in range(25)])
    expected = corpora.sql_result(
        BENCHMARK_CONTAMINATION_SQL, documents=docs, benchmark=benchmark
    )
    actual = find_contamination(
        docs, benchmark, broadcast_bytes=broadcast_bytes
    ).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, len(r.item_ids)) for r in actual} == {
        (r["doc_id"], r["n_words"], r["n_hit"], r["n_items"])
        for r in expected.to_pylist()
    }
    assert {row.contaminated for row in actual} == {True, False}


def test_hash_collision_does_not_cause_false_match(monkeypatch):
    monkeypatch.setattr(words, "mix", np.zeros_like)
    items = pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]})
    ngram_index = decontamination._BenchmarkNgramIndex(
        items, decontamination._hash_benchmark_ngrams(items, 2)
    )
    empty_spans = pa.array(
        [[]], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    [actual] = ngram_index.mark(pa.array(["x c d y"]), empty_spans).to_pylist()
    assert (actual["clean_text"], actual["item_ids"]) == ("x y", ["2"])


def test_removes_document_or_span_for_match_at_end_of_long_text(spark):
    long_text = random_text("long", 200_000)
    docs = table(
        spark,
        DOCS,
        [(1, f"{long_text} short one"), (2, "fine"), (2, "fine"), (3, None)],
    )
    benchmark = table(spark, BENCHMARK, ITEMS)
    clean_rows = [(2, "fine"), (2, "fine"), (3, None)]
    assert collect_sorted_rows(decontaminate(docs, benchmark)) == clean_rows
    assert collect_sorted_rows(decontaminate(docs, benchmark, remove="spans")) == [
        (1, f"{long_text} "),
        *clean_rows,
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    docs = table(spark, DOCS, [(1, "short one")])
    assert collect_sorted_rows(decontaminate(docs, table(spark, BENCHMARK, []))) == [
        (1, "short one")
    ]
    assert (
        collect_sorted_rows(
            decontaminate(table(spark, DOCS, []), table(spark, BENCHMARK, ITEMS))
        )
        == []
    )
