"""Sharding by vector bin packing, using the dot product heuristic of Panigrahy et al. (2011).

Each group of identical texts has a demand vector of bytes, tokens and rows, as shares of the
corpus. Groups are processed in descending order of their largest share, and each is assigned to the
shard whose free capacity has the highest dot product with its demand. Short texts therefore tie on
their single row and arrive in mixed lengths, which lets the heuristic balance both rows and bytes.

To parallelize this, groups are bucketed by size into *tiers*. Starting with the largest groups,
each tier is hash-partitioned into *lanes* of bounded length, and each lane is packed into a
proportional share of the capacity left by earlier tiers.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.frames import (
    AliasedInput,
    byte_count,
    row_key,
    shuffle_partitions,
    spread,
    word_count,
)
from tripyard.operators.relational import union_all
from tripyard.scratch import materialize

ROW_OVERHEAD_BYTES = 16
LOAD_METRICS = ("size", "n_tokens", "n_rows")

# Weight of each load metric in the dot product.
LOAD_METRIC_WEIGHTS = np.array([4, 1, 1])

TIER_RATIO = 8
LANE_GROUPS_PER_SHARD = 64
SPLITS_PER_SHARD = 8
ROWS_PER_RANGE = 200_000


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus 16), `n_tokens` (words), `shard` and a contiguous 0-based `slot`.

    Identical texts are co-located in one shard, as are all null texts, which count as zero text
    bytes and tokens. A group is split only if it is larger than a whole shard. Bytes take priority
    when the three metrics cannot all be balanced: a group exceeds a shard's byte capacity only if
    it fits in no shard. Ties go to the lowest shard. Every row gets its own slot, including
    duplicate rows and rows with a null ID, and the result does not depend on input order.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    aliased = AliasedInput(docs)
    text = aliased[text_column].cast("string")
    keyed = aliased.rows.withColumn("row", row_key(aliased[id_column], text))
    row_metrics = keyed.select(
        "row",
        F.coalesce(F.unhex(F.md5(text)), F.lit(b"")).alias("group"),
        byte_count(text).alias("bytes"),
        word_count(text).alias("words"),
    )
    row_metrics = materialize(
        row_metrics.groupBy(*row_metrics.columns).agg(
            F.sum(F.col("bytes") + ROW_OVERHEAD_BYTES).alias("size"),
            F.sum("words").alias("n_tokens"),
            F.count("*").alias("n_rows"),
        )
    )
    totals = np.array(
        [total or 1 for total in row_metrics.agg(*map(F.sum, LOAD_METRICS)).first()],
        float,
    )
    row_metrics = _split_oversized_groups(row_metrics, totals[0] / n_shards)
    groups = row_metrics.groupBy("group", "piece").agg(
        *(F.sum(name).alias(name) for name in LOAD_METRICS)
    )
    assigned = row_metrics.join(_place(groups, totals, n_shards), ["group", "piece"])

    n_ranges = math.ceil(
        max(totals[2] / ROWS_PER_RANGE, 4 * shuffle_partitions(docs)) / n_shards
    )
    slots = _assign_slot_offsets(
        materialize(assigned.drop("group", "piece", "size", "n_tokens")), n_ranges
    )
    duplicate_idx = F.row_number().over(Window.partitionBy("row").orderBy("row")) - 1
    return aliased.restore(
        keyed.join(slots, "row"),
        size=F.col("bytes") + ROW_OVERHEAD_BYTES,
        n_tokens=F.col("words"),
        shard=F.col("shard"),
        slot=F.col("first_slot") + duplicate_idx,
    )


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_RANGE
) -> None:
    """Write `assign_shards` output as one Parquet file per `shard=<n>/chunk=<n>`, sorted by slot.

    `output_dir` must not already exist.
    """
    chunked = sharded.withColumn("chunk", F.floor(F.col("slot") / rows_per_file))
    ordered = chunked.repartition("shard", "chunk").sortWithinPartitions(
        "shard", "chunk", "slot"
    )
    ordered.write.partitionBy("shard", "chunk").parquet(output_dir)


def bin_pack_lane(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each demand, in order, to a shard where its first dimension fits if possible."""
    free_capacity = capacity.copy()
    shards = np.empty(len(demands), np.int32)
    for i, demand in enumerate(demands):
        fits = free_capacity[:, 0] >= demand[0]
        dot_products = free_capacity @ (LOAD_METRIC_WEIGHTS * demand)
        scores = (
            np.where(fits, dot_products, -np.inf) if fits.any() else free_capacity[:, 0]
        )
        shards[i] = scores.argmax()
        free_capacity[shards[i]] -= demand
    return shards


def _split_oversized_groups(df: DataFrame, shard_bytes: float) -> DataFrame:
    """Add a `piece` salt that splits groups larger than a shard and is 0 for all other groups.

    There are fewer oversized groups than shards, so they are safe to broadcast.
    """
    n_splits = F.ceil(F.sum("size") / shard_bytes * SPLITS_PER_SHARD).alias("pieces")
    oversized = (
        df.groupBy("group").agg(n_splits).filter(F.col("pieces") > SPLITS_PER_SHARD)
    )
    joined = df.join(F.broadcast(materialize(oversized)), "group", "left")
    return joined.withColumn(
        "piece", spread(F.coalesce("pieces", F.lit(1)), "row")
    ).drop("pieces")


def _place(groups: DataFrame, totals: np.ndarray, n_shards: int) -> DataFrame:
    """Assign a `shard` to each (`group`, `piece`). Only shard loads carry over between tiers."""
    max_share = F.greatest(
        *(F.col(name) / float(total) for name, total in zip(LOAD_METRICS, totals))
    )
    tier = F.floor(
        F.log(float(TIER_RATIO), F.greatest(max_share * float(totals[2]), F.lit(1.0)))
    )
    groups = materialize(groups.withColumn("tier", tier))
    tier_stats = (
        groups.groupBy("tier").agg(F.count("*"), *map(F.sum, LOAD_METRICS)).collect()
    )

    output_template = groups.withColumn("shard", F.lit(None).cast("int")).drop("tier")
    free_capacity = np.full((n_shards, len(LOAD_METRICS)), 1 / n_shards)
    assignments = [output_template.limit(0)]
    for tier_id, n_groups, *demand in sorted(tier_stats, reverse=True):
        lane = spread(
            math.ceil(n_groups / (LANE_GROUPS_PER_SHARD * n_shards)), "group", "piece"
        )
        lanes = (
            groups.filter(F.col("tier") == tier_id)
            .drop("tier")
            .withColumn("lane", lane)
        )
        packer = _make_lane_packer(totals, free_capacity.copy(), np.maximum(demand, 1))
        assignments.append(
            materialize(
                lanes.groupBy("lane").applyInArrow(packer, output_template.schema)
            )
        )
        for shard, *load in (
            assignments[-1].groupBy("shard").agg(*map(F.sum, LOAD_METRICS)).collect()
        ):
            free_capacity[shard] -= load / totals
    return union_all(assignments).select("group", "piece", "shard")


def _make_lane_packer(
    totals: np.ndarray, free_capacity: np.ndarray, tier_demand: np.ndarray
):
    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.drop_columns("lane").sort_by(
            [("group", "ascending"), ("piece", "ascending")]
        )
        demands = np.column_stack([lane[name].to_numpy() for name in LOAD_METRICS])
        order = np.argsort(-(demands / totals).max(axis=1), kind="stable")
        shards = bin_pack_lane(
            demands[order] / totals, free_capacity * (demands.sum(axis=0) / tier_demand)
        )
        return lane.take(order).append_column("shard", pa.array(shards))

    return pack_lane


def _assign_slot_offsets(df: DataFrame, n_ranges: int) -> DataFrame:
    """Number each shard's rows in hash order, processing `n_ranges` hash ranges in parallel."""
    df = df.withColumn("order", F.shiftrightunsigned(F.xxhash64("row"), 32))
    df = df.withColumn("run", F.shiftright(F.col("order") * n_ranges, 32))

    def count_preceding_rows(window: Window):
        return F.sum("n_rows").over(window) - F.col("n_rows")

    range_counts = df.groupBy("shard", "run").agg(F.sum("n_rows").alias("n_rows"))
    range_offset = count_preceding_rows(
        Window.partitionBy("shard").orderBy("run")
    ).alias("offset")
    offset_in_range = count_preceding_rows(
        Window.partitionBy("shard", "run").orderBy("order", "row")
    )
    with_offsets = df.join(
        range_counts.select("shard", "run", range_offset), ["shard", "run"]
    )
    return with_offsets.withColumn("first_slot", F.col("offset") + offset_in_range)
