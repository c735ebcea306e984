"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.measures import row_count
from tripyard.functions.values import is_finite, all_not_null
from tripyard.operators.feeds import call_key, with_service_day
from tripyard.operators.relational import union_all
from tripyard.operators.spatial import FLOW_KEY, with_flow

DELAY_PERCENTILES = (50, 90, 99)

# 2**14 registers give a standard error of 0.8 %.
HLL_LOG_REGISTERS = 14

# A single task merges the per-partition frequent-item summaries, so cap the partition count.
MAX_SUMMARIES = 10_000


def delay_quantiles(trips: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate delay percentiles per source and route, with rank error of at most 1/`accuracy`."""
    probabilities = [percentile / 100 for percentile in DELAY_PERCENTILES]
    quantiles = F.percentile_approx("delay_min", probabilities, accuracy)
    return (
        trips.filter(is_finite("delay_min"))
        .groupBy("source", "route_id")
        .agg(
            row_count("trips"),
            *(
                quantiles[index].alias(f"p{percentile}_delay_min")
                for index, percentile in enumerate(DELAY_PERCENTILES)
            ),
        )
    )


def distinct_trips(passenger_counts: DataFrame) -> DataFrame:
    """Count raw passenger feed rows and estimate distinct trips per day, per month and overall.

    The HLL sketch uses the trip key directly to avoid hashing it into an id. The key includes
    the day, so no trip appears on two days and the daily estimates are additive.
    """
    sketch = F.hll_sketch_agg(call_key(), HLL_LOG_REGISTERS)
    daily = (
        with_service_day(passenger_counts)
        .filter(all_not_null("operating_day"))
        .groupBy("operating_day")
        .agg(row_count("raw_rows"), F.hll_sketch_estimate(sketch).alias("approx_trips"))
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("raw_rows", "approx_trips")
    ]
    month = F.trunc("operating_day", "month")
    grains = {
        "day": daily.withColumnRenamed("operating_day", "period_start"),
        "month": daily.groupBy(month.alias("period_start")).agg(*totals),
        "all": daily.agg(F.lit(None).cast("date").alias("period_start"), *totals),
    }
    return union_all(
        df.select(F.lit(name).alias("grain"), "*") for name, df in grains.items()
    )


def busiest_flows(trips: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the origin-destination flows with at least `min_share` of the geolocated trips.

    A frequent-items pass finds at most 2/`min_share` candidate flows, with no false negatives.
    A second scan counts only those candidates, so the result is exact without building the
    full origin-destination matrix.
    """
    flows = with_flow(trips).select(F.struct(*FLOW_KEY).alias("flow"))
    frequent_items = flows.coalesce(MAX_SUMMARIES).freqItems(["flow"], min_share / 2)
    candidates = frequent_items.select(F.explode("flow_freqItems").alias("candidate"))
    flow_with_count = F.struct("candidate.*", F.col("count").alias("approx_trips"))
    return (
        flows.join(F.broadcast(candidates), F.col("flow") == F.col("candidate"), "left")
        .groupBy("candidate")
        .count()
        .agg(
            F.collect_list(flow_with_count).alias("counted"),
            F.sum("count").alias("total_trips"),
        )
        .select(F.inline("counted"), "total_trips")
        .filter(
            all_not_null(*FLOW_KEY)
            & (F.col("approx_trips") / F.col("total_trips") >= min_share)
        )
    )
