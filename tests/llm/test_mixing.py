"""Test token budgets against hand-computed values and sampling against a sequential reference."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import table
from tests.support import collect_sorted_rows
from tripyard.llm.mixing import Recipe, mix_sources, plan_budgets

SCHEMA = dict.fromkeys(("domain", "lang", "source", "text"), "string") | {
    "doc_id": "bigint"
}
LEAVES = {
    ("web", "en", "big"): 5_000,
    ("web", "en", "tiny"): 20,
    ("web", "de", "big"): 5_000,
    ("books", "en", "old"): 150,
    ("books", "de", "old"): 400,
}


def planned_budgets(spark, **recipe) -> list[int | None]:
    docs = table(
        spark, SCHEMA, [(*leaf, "w " * tokens) for leaf, tokens in LEAVES.items()]
    )
    budgets = {
        row[:3]: row.budget for row in plan_budgets(docs, Recipe(**recipe)).collect()
    }
    return list(map(budgets.get, LEAVES))


def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark):
    assert planned_budgets(spark, tokens=800) == [180, 20, 200, 150, 250]
    assert planned_budgets(spark, tokens=2_000) == [705, 20, 725, 150, 400]


def test_budget_is_capped_by_available_tokens_across_epochs(spark):
    assert planned_budgets(spark, tokens=2_000, max_epochs=2) == [
        460,
        40,
        500,
        300,
        700,
    ]
    assert planned_budgets(spark, share_of_corpus=9.0) == list(LEAVES.values())


def test_applies_weights_by_level_and_by_path(spark):
    weights = {"domain": {"web": 3}, "source": {"tiny": 0}, ("books", "de"): 0.25}
    assert planned_budgets(spark, tokens=400, weights=weights) == [
        150,
        None,
        150,
        80,
        20,
    ]
    assert sum(planned_budgets(spark, tokens=101)) == 101
    for invalid_weights in ({"domain": {"web": -1}}, {"colour": {"red": 1}}):
        with pytest.raises(ValueError):
            Recipe(invalid_weights)


def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_met(spark):
    rng = random.Random(0)
    leaves = rng.choices(list(LEAVES), [60, 1, 20, 3, 8], k=1_500)
    rows = [(*leaf, "w " * rng.randint(1, 30), n) for n, leaf in enumerate(leaves)]
    docs = table(spark, SCHEMA, rows)
    recipe = Recipe(share_of_corpus=0.7, max_epochs=3, seed=5)

    epochs = docs.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    sort_key = F.xxhash64(F.lit(5), "epoch", F.xxhash64("doc_id", "text"))
    remaining_budget = {
        row[:3]: row.budget for row in plan_budgets(docs, recipe).collect()
    }
    expected = []
    for row in epochs.orderBy("epoch", sort_key).collect():
        if remaining_budget[row[:3]] > 0:
            remaining_budget[row[:3]] -= len(row.text.split())
            expected.append((row.doc_id, row.epoch))

    mixed = mix_sources(docs.repartition(5), recipe)
    assert collect_sorted_rows(mixed, "doc_id", "epoch") == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    corpora.assert_no_python_udfs(mixed)


def test_handles_null_empty_long_and_duplicate_rows(spark):
    rows = [
        (None, None, None, "a b", None),
        ("web", None, "s", "c", 1),
        ("web", None, "s", "c", 1),
        ("web", "en", "s", None, 2),
        ("web", "en", "s", " ", 3),
        ("web", "de", "s", "w " * 200_000, 4),
    ]
    docs = corpora.with_conflicting_columns(table(spark, SCHEMA, rows))
    mixed = mix_sources(docs, Recipe({"lang": {"en": 2, "de": 0.5}}))
    assert collect_sorted_rows(mixed, "doc_id", "n_tokens") == [
        (1, 1),
        (1, 1),
        (4, 200_000),
        (None, 2),
    ]
    corpora.assert_conflicting_columns_preserved(mixed.collect())
    assert mix_sources(docs, Recipe(tokens=0)).collect() == []
    assert mix_sources(table(spark, SCHEMA, []), Recipe()).collect() == []
