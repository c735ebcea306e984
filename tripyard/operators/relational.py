"""General-purpose DataFrame operations that are robust to key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.values import all_not_null
from tripyard.operators.lots import DayBucketPartitioner
from tripyard.schemas import Schema, conform
from tripyard.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.tripyard.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_FIELD = 16
VARIABLE_LENGTH_TYPES = ("string", "binary", "struct", "array", "map")

# Any key outside the 2,000 most frequent holds less than 1/2,000 of the rows. A sample is enough
# to detect hot keys: it only affects the join strategy for a row, not the result.
HOT_KEYS = 2_000
HOT_KEY_PROBE = 0.02


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: Schema
) -> DataFrame:
    """Build a small DataFrame from literal rows without starting Python workers."""
    if not rows:
        return conform(spark.range(1).drop("id"), schema).limit(0)
    columns = (
        F.lit(list(values)).alias(name) for name, values in zip(schema, zip(*rows))
    )
    return conform(
        spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(*columns))), schema
    )


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive new columns and prevent predicate pushdown from recomputing them.

    Catalyst pushes a filter below a projection by copying the expression into it, once per
    reference. It does not do so for a generator, so the values pass through a one-row `inline`.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def ascending(names: Iterable[str]) -> list[Column]:
    """Return the sort order used for all tie-breaks: ascending, with nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order.

    Spark plans this as a window group limit on both sides of the shuffle, so each input task
    shuffles one row per key, no matter how many duplicates a hot key has.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_num).filter("_place = 1").drop("_place")


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure the rows and tell whether they stay within `spark.tripyard.broadcastBytes`.

    Nothing fits in a session that has Spark's own broadcasts switched off.
    """
    conf = rows.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    byte_lengths = (
        F.sum(F.octet_length(F.col(name).cast("string")))
        for name, dtype in rows.dtypes
        if dtype.startswith(VARIABLE_LENGTH_TYPES)
    )
    sizes = rows.agg(
        F.count("*") * (BYTES_PER_FIELD * len(rows.columns)), *byte_lengths
    ).first()
    max_bytes = int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    return sum(size or 0 for size in sizes) <= max_bytes


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], costly_facts: bool = False
) -> DataFrame:
    """Left-join a lookup table that has at most one row per join key.

    The lookup is scanned first to estimate its size, so materialize it if it is expensive to
    compute. A small lookup is broadcast. With a large one, fact rows with hot or null keys are
    broadcast-joined to just the hot lookup entries; only the evenly distributed remainder is
    shuffled. This scans the facts three times, so `costly_facts` skips hot key detection. In that
    mode, null-key rows bypass the join and adaptive query execution (AQE) handles remaining skew.
    """
    keys = list(keys)
    columns = [f"`{name}`" for name in dict.fromkeys(facts.columns + lookup.columns)]
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, "left").selectExpr(*columns)
    if costly_facts:
        joined_df = facts.filter(all_not_null(*keys)).join(
            lookup.hint("merge"), keys, "left"
        )
        return joined_df.unionByName(
            facts.filter(~all_not_null(*keys)), True
        ).selectExpr(*columns)

    sampled_keys = (
        facts.filter(all_not_null(*keys)).select(*keys).sample(HOT_KEY_PROBE, seed=0)
    )
    key_counts = sampled_keys.groupBy(*keys).agg(F.count("*").alias("_hot_rows"))
    hot_keys = F.broadcast(
        materialize(key_counts.orderBy(F.desc("_hot_rows")).limit(HOT_KEYS))
    )
    hot_lookup = F.broadcast(lookup.join(hot_keys, keys, "left_semi"))
    flagged_df = facts.join(hot_keys, keys, "left")
    needs_shuffle = all_not_null(*keys) & F.isnull("_hot_rows")
    broadcast_joined_df = flagged_df.filter(~needs_shuffle).join(
        hot_lookup, keys, "left"
    )
    merge_joined_df = flagged_df.filter(needs_shuffle).join(
        lookup.hint("merge"), keys, "left"
    )
    return broadcast_joined_df.unionByName(merge_joined_df).selectExpr(*columns)


def join_aggregate(rows: DataFrame, agg_df: DataFrame, key: str) -> DataFrame:
    """Join rows to a per-key aggregate in a way that allows skew join optimization.

    AQE splits skewed partitions only if both join sides come directly from a shuffle. Coalescing
    discards the aggregate's output partitioning, which forces a separate shuffle for that side.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.join(agg_df.coalesce(max(num_partitions, 2)), key)


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys_df` using `join_lookup`. The rows of `keys_df` must be distinct."""
    flagged_df = join_lookup(
        rows, keys_df.withColumn("_wanted", F.lit(True)), keys_df.columns
    )
    return flagged_df.filter("_wanted").drop("_wanted")


def prefilter_by_broadcast(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys_df` if it can be broadcast; otherwise return `rows` unchanged.

    Before a join with a small batch, this lets a large table be scanned rather than shuffled.
    """
    if not fits_broadcast(keys_df):
        return rows
    return _null_safe_filter_join(rows, F.broadcast(keys_df), "left_semi")


def get_new_records(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] = (),
    day: str | None = None,
) -> DataFrame:
    """Return one incoming row per new key: the first by `order`, or an arbitrary one if omitted.

    Existing keys rank ahead of incoming rows, so one shuffle covers deduplication and anti-join.
    `day` names a date or timestamp column that is constant per key; the result is clustered by day.
    """

    def deduplicate(rows: DataFrame, group_cols: list[str]) -> DataFrame:
        return first_per_key(rows, group_cols, [F.desc("_stored"), *order])

    existing_keys = existing_df.select(*dict.fromkeys([*keys, day] if day else keys))
    existing_keys = prefilter_by_broadcast(
        existing_keys, incoming_df.select(*keys)
    ).withColumn("_stored", F.lit(True))
    candidates = incoming_df.withColumn("_stored", F.lit(False)).unionByName(
        existing_keys, True
    )
    day_expr = F.col(day) if day else F.lit(None)
    deduped_df = DayBucketPartitioner(candidates, keys, day_expr).reduce(
        candidates, deduplicate, day_expr
    )
    return deduped_df.filter("NOT _stored").drop("_stored")


def _null_safe_filter_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi-join or anti-join on all columns of `keys`."""
    conditions = [
        F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys.columns
    ]
    return rows.join(
        keys.toDF(*(f"_key_{name}" for name in keys.columns)), conditions, how
    )


def with_lower_median(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add the exact lower `median` per key to a histogram of distinct values and their `count`.

    Only distinct values are sorted, so key skew in the original rows does not matter.
    """
    window = Window.partitionBy(*keys)
    in_upper_half = 2 * F.sum("count").over(window.orderBy(value)) >= F.sum(
        "count"
    ).over(window)
    candidates = histogram.withColumn("median", F.when(in_upper_half, F.col(value)))
    return candidates.withColumn("median", F.min("median").over(window))
