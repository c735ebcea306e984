"""Test vector bin packing of synthetic documents into shards."""

import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import DOCS, random_text, table, words_of
from tests.support import collect_sorted_rows
from tripyard.llm.sharding import assign_shards, bin_pack_lane, write_shards


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def shard_skew(sharded) -> list[float]:
    loads = sharded.groupBy("shard").agg(F.sum("size"), F.sum("n_tokens"), F.count("*"))
    loads = np.array(loads.drop("shard").collect())
    return (np.ptp(loads, axis=0) / loads.mean(axis=0)).tolist()


def test_assigns_group_by_highest_dot_product_among_shards_with_capacity():
    capacity = np.array([[5.0, 1, 9], [5, 9, 1], [0.5, 20, 20]])
    demands = np.array([[1.0, 3, 0], [1, 0, 3], [0.5, 1, 1], [9, 0, 0]])
    assert bin_pack_lane(demands, capacity).tolist() == [1, 0, 2, 0]


def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(spark):
    rng = random.Random(0)
    texts = [
        f"{n} " + rng.choice(["a ", "lengthy-word "]) * int(rng.lognormvariate(3, 1.2))
        for n in range(6_000)
    ]
    rows = list(enumerate(texts + rng.choices(texts[:200], k=600)))
    sharded = assign_shards(table(spark, DOCS, rows), 5)
    assert (np.array(shard_skew(sharded)) < [0.005, 0.05, 0.05]).all()
    assert sharded.select("text", "shard").distinct().count() == len(texts)
    assert_contiguous_slots(sharded.collect())
    shuffled = assign_shards(table(spark, DOCS, rows[::-1]).repartition(3), 5)
    assert collect_sorted_rows(shuffled) == collect_sorted_rows(sharded)


def test_balances_bytes_tokens_and_rows_on_realistic_corpus(spark, large_dir):
    sharded = assign_shards(spark.read.parquet(f"{large_dir}/documents.parquet"), 40)
    assert (np.array(shard_skew(sharded)) < [0.015, 0.04, 0.04]).all()


def test_splits_only_groups_larger_than_a_shard(spark):
    rows = [(n, random_text("hot" if n % 3 == 0 else n // 3, 20)) for n in range(3_000)]
    sharded = assign_shards(table(spark, DOCS, rows), 10)
    assert shard_skew(sharded)[0] < 0.03
    shard_counts = sharded.groupBy("text").agg(
        F.count_distinct("shard").alias("shards")
    )
    assert collect_sorted_rows(shard_counts.filter("shards > 1"), "text") == [
        (random_text("hot", 20),)
    ]


def test_handles_null_empty_long_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "é b"),
        (4, "é b"),
        (4, "c"),
        (None, "d"),
    ]
    rows.append((5, random_text(5, 100_000)))
    docs = corpora.with_conflicting_columns(table(spark, DOCS, rows)).withColumn(
        "Shard", F.lit("x")
    )
    actual = assign_shards(docs, 40).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.size == len((row.text or "").encode()) + 16
        assert row.n_tokens == len(words_of(row.text)) and 0 <= row.shard < 40
    assert len({(row.text, row.shard) for row in actual}) == 6
    assert_contiguous_slots(actual)
    corpora.assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(table(spark, DOCS, []), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(table(spark, DOCS, []), 0)


def test_writes_all_rows_in_slot_order(spark, tmp_path):
    rows = [(n, random_text(n, 5)) for n in range(90)]
    write_shards(assign_shards(table(spark, DOCS, rows), 3), str(tmp_path / "out"), 20)
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")), "doc_id", "text")
        == rows
    )
    [last_chunk_file] = (tmp_path / "out/shard=2/chunk=1").glob("*.parquet")
    assert pq.read_table(last_chunk_file)["slot"].to_pylist() == list(range(20, 30))
