"""Test near-duplicate grouping against a brute-force pairwise comparison of synthetic texts."""

import random
from itertools import combinations

import pytest

from tests.llm import corpora
from tests.llm.corpora import DOCS, fold, random_text, table, words_of
from tests.support import executed_plan, collect_sorted_rows
from tripyard.llm import queries
from tripyard.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = words_of(fold(text))
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        min_size, max_size = sorted((len(shingles_a), len(shingles_b)))
        if min_size and components[a] != components[b] and 5 * min_size >= 4 * max_size:
            overlap = len(shingles_a & shingles_b)
            if 5 * overlap >= 4 * (min_size + max_size - overlap):
                low, high = sorted((components[a], components[b]))
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return sorted(
        (i, len(shingles[i]), components[i], components[i] == i) for i in shingles
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = "edit"
    return " ".join(words)


@pytest.mark.parametrize(
    "tile_bytes", [30_000, 2_000], ids=["one wing", "several wings"]
)
def test_large_cluster_with_outliers_matches_brute_force_across_tiles(
    spark, tile_bytes
):
    base = random_text("base", 100)
    texts = [apply_random_edits(base, seed, seed % 13) for seed in range(260)]
    texts += [
        f"{random_text('footer', 30)} {random_text(seed, 2 + seed % 9)}"
        for seed in range(60)
    ]
    rows = list(zip(random.Random(1).sample(range(10_000), len(texts)), texts))
    actual = near_duplicate_groups(
        table(spark, DOCS, rows), MinHash(2, tile_bytes=tile_bytes)
    )
    expected = brute_force_groups(rows, 2)
    assert collect_sorted_rows(actual, *RESULT_COLUMNS) == expected
    assert 20 < sum(is_kept for *_, is_kept in expected) < 250


def test_grouping_is_transitive_and_threshold_is_inclusive(spark):
    words = random_text("chain", 200).split()
    rows = [(n, " ".join(words[10 * n : 10 * n + 91])) for n in range(8)]
    other_words = random_text("apart", 200).split()
    rows += [(20, " ".join(other_words[:90])), (21, " ".join(other_words[10:100]))]
    actual = collect_sorted_rows(
        near_duplicate_groups(table(spark, DOCS, rows), MinHash(2)), *RESULT_COLUMNS
    )
    assert actual == brute_force_groups(rows, 2)
    assert [component for _, _, component, _ in actual] == [0] * 8 + [20, 21]


def test_handles_null_short_long_and_duplicate_rows(spark):
    long_text = random_text("long", 50_000)
    text = random_text("text", 30)
    rows = [(1, None), (2, None), (3, " \n"), (4, "Hi there"), (5, "hi\tTHERE ")]
    rows += [(6, "É"), (7, "é")]
    rows += [
        (8, long_text),
        (9, apply_random_edits(long_text, 0, 50)),
        (10, text),
        (10, text),
        (None, text),
    ]
    rows += [(4, random_text("same id", 30)), (None, random_text("no id", 30))]
    docs = corpora.with_conflicting_columns(table(spark, DOCS, rows))
    assert collect_sorted_rows(near_duplicate_groups(docs), *RESULT_COLUMNS) == [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (4, 26, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 49_996, 8, True),
        (9, 49_996, 8, False),
        (10, 26, 10, True),
        (10, 26, 10, True),
        (None, 26, 10, False),
        (None, 26, None, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated, "doc_id")] == [
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        10,
        None,
    ]
    corpora.assert_conflicting_columns_preserved(deduplicated.collect())


def test_intermediate_tables_are_not_broadcast(spark, writes):
    rows = [
        (seed, apply_random_edits(random_text("base", 100), seed, seed % 13))
        for seed in range(26)
    ]
    final_plan = executed_plan(
        near_duplicate_groups(table(spark, DOCS, rows), MinHash(2))
    )
    assert not [
        plan for plan in (*writes.values(), final_plan) if "BroadcastExchange" in plan
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, DOCS, [])).collect() == []


def test_query_matches_brute_force_on_realistic_corpus(spark, sample_dir):
    rows = collect_sorted_rows(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_groups(rows, 2)


def test_default_lsh_config_has_negligible_false_negative_rate():
    assert MinHash().miss_chance(0.8) < 2e-6
    assert MinHash().miss_chance(0.2) > 0.99
    with pytest.raises(ValueError):
        MinHash(halves=1)
