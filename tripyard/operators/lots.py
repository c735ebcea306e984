"""Per-key reduction in tasks of bounded size, each covering only a few days.

Spark sorts or hashes an entire input split before a shuffle. A split of a compact feed holds
millions of mostly distinct rows, so this map-side step spills them all and removes almost none.
This module shuffles first, into *buckets*: one day, or an equal share of a large day. The result
can be written to a time-partitioned table without another shuffle.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_ROWS_CONFIG_KEY = "spark.tripyard.lotRows"
DEFAULT_BUCKET_ROWS = 125_000
MIN_BUCKET_ROWS = 10_000
BUCKETS_PER_TASK = 2

# Hot keys are detected from a sample. This only affects how rows are shuffled, not the result.
SAMPLES_PER_BUCKET = 50

_NULL_DAY_SENTINEL = -(2**31)


class DayBucketPartitioner:
    """Plan buckets for `rows` in a single pass that counts them by `day` and samples their `keys`.

    `kin` is a clustering expression derived from the keys. Rows with the same value share a bucket
    unless they would fill it, which improves compression by colocating similar rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        day: Column,
        kin: Column | None = None,
    ):
        spark = rows.sparkSession
        max_rows = int(spark.conf.get(BUCKET_ROWS_CONFIG_KEY, str(DEFAULT_BUCKET_ROWS)))
        cluster_hash = F.xxhash64(*keys) if kin is None else F.xxhash64(kin)
        sampled_hash = F.when(
            F.col("draw") < SAMPLES_PER_BUCKET / max_rows, cluster_hash
        )
        is_hot = F.isnotnull("probe") & (F.col("count") > SAMPLES_PER_BUCKET)
        day_stats = (
            rows.select(*keys, _epoch_day(day).alias("day_no"), F.rand(0).alias("draw"))
            .groupBy("day_no", sampled_hash.alias("probe"))
            .count()
            .groupBy("day_no")
            .agg(F.sum("count"), F.collect_list(F.when(is_hot, F.col("probe"))))
            .collect()
        )
        total = sum(size for _, size, _ in day_stats)
        cores = spark.sparkContext.defaultParallelism
        bucket_rows = min(
            max_rows, max(MIN_BUCKET_ROWS, total // (BUCKETS_PER_TASK * cores))
        )
        self.keys = list(keys)
        self.tasks = max(2, cores, math.ceil(total / (BUCKETS_PER_TASK * bucket_rows)))
        self.parts = {
            day_no: math.ceil(size / bucket_rows)
            for day_no, size, _ in day_stats
            if size > bucket_rows
        }
        self.hot_families = sorted(
            {h for *_, hot_hashes in day_stats for h in hot_hashes}
        )
        self._family = cluster_hash

    def reduce(
        self,
        rows: DataFrame,
        reducer: Callable[[DataFrame, list[str]], DataFrame],
        day: Column,
    ) -> DataFrame:
        """Call `reducer` with the rows and their grouping columns; the result is clustered by day.

        All rows of a key must have the same `day`. A key or `kin` value large enough to fill a
        bucket is reduced before bucketing, so each input task shuffles only one row per key. This
        costs a sort and a second shuffle, so those rows are scanned separately from the rest.
        """
        bucket_col = f"{self.keys[0]}_lot"

        def reduce_in_buckets(df: DataFrame) -> DataFrame:
            return reducer(
                self._deal(df, day, bucket_col, self._family), [bucket_col, *self.keys]
            ).drop(bucket_col)

        if not self.hot_families:
            return reduce_in_buckets(rows)
        is_hot = self._family.isin(self.hot_families)
        reduced_df = reducer(rows.filter(is_hot), self.keys)
        hot_df = self._deal(reduced_df, day, bucket_col, F.xxhash64(*self.keys)).drop(
            bucket_col
        )
        return reduce_in_buckets(rows.filter(~is_hot)).unionByName(hot_df)

    def _deal(
        self, rows: DataFrame, day: Column, bucket_col: str, hash_expr: Column
    ) -> DataFrame:
        num_buckets = F.lit(1)
        if self.parts:
            buckets_by_day = F.map_from_arrays(
                F.lit(list(self.parts)), F.lit(list(self.parts.values()))
            )
            num_buckets = F.coalesce(
                F.try_element_at(buckets_by_day, F.col(bucket_col)), num_buckets
            )
        bucket_id = F.shiftleft(F.col(bucket_col).cast("bigint"), 32) + F.pmod(
            hash_expr, num_buckets
        )
        bucketed_df = rows.withColumn(bucket_col, _epoch_day(day)).withColumn(
            bucket_col, bucket_id
        )
        return bucketed_df.repartition(self.tasks, bucket_col)


def _epoch_day(day: Column) -> Column:
    return F.coalesce(F.unix_date(day.cast("date")), F.lit(_NULL_DAY_SENTINEL))
