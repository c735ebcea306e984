"""Deterministic sampling of trips by id.

Trip ids are hashes, so the lowest ids form an unbiased sample. To find them without sorting a whole
table or stratum in one task, ids are bucketed by prefix and counted. Buckets below the cutoff are
included in full, and only the bucket that spans the cutoff is sorted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.measures import row_count
from tripyard.functions.values import all_not_null
from tripyard.operators.relational import ascending, join_lookup
from tripyard.scratch import materialize

SLICE_DIGITS = 3

# Use longer prefixes within this many standard deviations of the expected cutoff.
CUT_MARGIN = 6


def _id_prefix() -> Column:
    return F.substring("trip_id", 1, SLICE_DIGITS)


def _id_prefix_near_cutoff(limit: int, total: int) -> Column:
    """Refine `_id_prefix` to about one id per bucket near the expected cutoff, `limit` of `total`.

    Each bucket is labeled with its lower bound, so buckets sort in id order even for non-hash ids.
    The number of fine-grained buckets scales with the square root of the limit, not the table size.
    """
    # Two more hex digits than are needed to number the rows make prefix collisions rare.
    digits = len(f"{total:x}") + 2
    margin = CUT_MARGIN * math.isqrt(limit)
    rank_bounds = max(limit - margin, 0), min(limit + margin, total - 1)
    low, high = (f"{rank * 16**digits // total:0{digits}x}" for rank in rank_bounds)
    return (
        F.when(F.col("trip_id") >= high, F.greatest(_id_prefix(), F.lit(high)))
        .when(F.col("trip_id") >= low, F.substring("trip_id", 1, digits))
        .otherwise(_id_prefix())
    )


def _compute_cutoffs(
    trips: DataFrame, prefix: Column, quota: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Find the bucket (`cut_slice`) that fills each group's `quota` and its `wanted` row count.

    The quota may reference `group_rows`. Each window partition holds one row per `prefix` value.
    """
    window = Window.partitionBy(*by)
    cumulative_rows = F.sum("slice_rows").over(
        window.orderBy(F.asc_nulls_last("cut_slice"))
    )
    return (
        trips.groupBy(*by, prefix.alias("cut_slice"))
        .agg(row_count("slice_rows"))
        .withColumn("group_rows", F.sum("slice_rows").over(window))
        .withColumn("wanted", quota - (cumulative_rows - F.col("slice_rows")))
        .filter(F.col("wanted").between(1, F.col("slice_rows")))
    )


def take_first_trips(trips: DataFrame, limit: int, expected_rows: int = 0) -> DataFrame:
    """Return the first `limit` rows by trip id, then by the other columns. The output is unsorted.

    `expected_rows` is a previous row count, used to avoid recounting a large table.
    A stale value does not affect the result.
    """
    if limit == 0:
        return trips.limit(0)
    # Counting stored trips reads no columns, so a table within the limit needs no data scan here.
    total = expected_rows if expected_rows > limit else trips.count()
    if total <= limit:
        return trips
    prefix = _id_prefix_near_cutoff(limit, total)
    trip_id = F.col("trip_id")
    cutoff = _compute_cutoffs(trips, prefix, F.lit(limit)).first()
    if cutoff is None:
        return trips
    if cutoff.cut_slice is None:
        below_cutoff = trip_id.isNotNull()
        at_cutoff = trip_id.isNull()
    else:
        below_cutoff = trip_id < cutoff.cut_slice
        at_cutoff = trip_id.startswith(cutoff.cut_slice[:SLICE_DIGITS]) & (
            prefix == cutoff.cut_slice
        )
    if cutoff.wanted == cutoff.slice_rows:
        return trips.filter(below_cutoff | at_cutoff)
    order = ascending(dict.fromkeys(("trip_id", *trips.columns)))
    return trips.filter(below_cutoff).unionByName(
        _take_ordered(trips.filter(at_cutoff), order, cutoff.wanted)
    )


def _take_ordered(rows: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows, using range partitioning to avoid a single-task merge."""
    tiebreaker = F.monotonically_increasing_id()
    partitioned_df = materialize(rows.withColumn("tie", tiebreaker)).repartitionByRange(
        *order, "tie"
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )
    offset = F.sum("count").over(Window.partitionBy(F.lit(0)).orderBy("range")) - F.col(
        "count"
    )
    offsets_df = (
        partitioned_df.groupBy("range").count().select("range", offset.alias("before"))
    )
    row_num = F.col("before") + F.row_number().over(
        Window.partitionBy("range").orderBy(*order)
    )
    ranked_df = partitioned_df.join(
        offsets_df.filter(F.col("before") < limit), "range"
    ).withColumn("place", row_num)
    return ranked_df.filter(F.col("place") <= limit).select(*rows.columns)


def stratified_sample(trips: DataFrame, one_in: int = 100) -> DataFrame:
    """Sample 1/`one_in` of the distinct trip ids per source and route, at least one per stratum.

    `weight` is the number of trips in the stratum that each sampled id represents.
    """
    trip_ids = trips.filter(all_not_null("trip_id")).select(
        F.struct("source", "route_id").alias("stratum"), "trip_id"
    )
    size = F.col("group_rows")
    cutoff_prefix = F.col("cut_slice")
    quota = F.ceil(size / one_in)
    cutoffs = materialize(
        _compute_cutoffs(trip_ids.distinct(), _id_prefix(), quota, by=["stratum"])
    )
    candidates = (
        join_lookup(trip_ids, cutoffs, ["stratum"])
        .filter(_id_prefix() <= cutoff_prefix)
        .distinct()
    )
    row_num = F.row_number().over(
        Window.partitionBy("stratum", _id_prefix()).orderBy("trip_id")
    )
    return (
        candidates.withColumn("place", row_num)
        .filter((_id_prefix() < cutoff_prefix) | (F.col("place") <= F.col("wanted")))
        .select(
            "stratum.*",
            "trip_id",
            size.alias("stratum_trips"),
            (size / quota).alias("weight"),
        )
    )
