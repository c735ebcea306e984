"""Test substring deduplication against brute-force n-gram counts on synthetic texts."""

import random
from collections import Counter

import pytest

from tests.llm import corpora
from tests.llm.corpora import DOCS, random_text, table, words_of
from tests.support import executed_plan, collect_sorted_rows
from tripyard.llm.repeats import remove_repeats


def brute_force_dedup(texts: list[str | None], window: int) -> list[list[str]]:
    docs = list(map(words_of, texts))
    doc_ngrams = [
        [tuple(doc[i : i + window]) for i in range(len(doc) - window + 1)]
        for doc in docs
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    deduplicated = []
    for doc, ngrams in zip(docs, doc_ngrams):
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        deduplicated.append(
            [word for index, word in enumerate(doc) if index not in removed]
        )
    return deduplicated


def assert_matches_brute_force(spark, rows, window, **options):
    docs = corpora.with_conflicting_columns(table(spark, DOCS, rows))
    actual = remove_repeats(docs, window, **options).collect()
    expected = Counter(
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(kept_words),
            tuple(kept_words),
        )
        for (doc_id, text), kept_words in zip(
            rows, brute_force_dedup([text for _, text in rows], window)
        )
    )
    assert Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(words_of(r.text))) for r in actual
    ) == (expected)
    corpora.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("window", [1, 6, 7])
def test_matches_brute_force_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(60))) for _ in range(120)]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "once"])), window, lot_bytes=900
    )


def test_detects_repeats_at_any_offset_unless_shorter_than_window(spark):
    texts = [
        f"{random_text(f'{shift}{side}{length}', shift * side)} {random_text(f'{shift}/{length}', length)}"
        for shift in range(19)
        for length in (34, 35)
        for side in (1, 2)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 35, lot_bytes=2_000)


def test_handles_high_frequency_passage_and_long_text(spark):
    passage = random_text("shared", 50)
    texts = [
        f"{random_text(n, n % 23)} {passage} {random_text(-n - 1, 5)}"
        for n in range(300)
    ]
    long_text = f"{random_text('long', 60_000)} {passage} {'la ' * 100}{'w' * 100_000}"
    assert_matches_brute_force(
        spark, list(enumerate([*texts, long_text])), 35, lot_bytes=50_000
    )


def test_handles_null_empty_and_duplicate_rows(spark):
    duplicate = (5, random_text(5, 40))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, random_text(4, 40)),
        duplicate,
        duplicate,
        (5, random_text(6, 40)),
    ]
    assert_matches_brute_force(spark, [*rows, (7, "short"), (8, "short")], 35)


def test_preserves_remaining_whitespace_and_is_case_sensitive(spark):
    rows = [(1, "Top\n\nx y  z\tend\n"), (2, "x\ny z"), (3, "X y z"), (4, None)]
    assert collect_sorted_rows(remove_repeats(table(spark, DOCS, rows), 3)) == [
        (1, "Top\n\nend\n", 5, 3, [(1, 4)]),
        (2, "", 3, 3, [(0, 3)]),
        (3, "X y z", 3, 0, []),
        (4, None, 0, 0, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, DOCS, [])).collect() == []


def test_reuses_document_shuffle_to_scan_input_once(spark, sample_dir):
    plan = executed_plan(
        remove_repeats(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1
