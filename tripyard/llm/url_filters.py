"""URL filtering as a sort-merge range join, using only built-in Spark functions.

With its labels reversed, a host is a prefix of all its subdomains, just as a path is a prefix of
its subpaths. Keys that share a prefix form an interval of the sort order, and any two such
intervals are nested or disjoint. URLs and rules are therefore sorted together and matched by a
sweep line with a stack of open rules: once over hosts, then over paths within each matching rule
host. Rules are never broadcast, so a blocklist can be as large as the crawl.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.frames import AliasedInput, row_key, shuffle_partitions
from tripyard.operators.relational import join_aggregate
from tripyard.scratch import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host (first `://` to `/`, `?`, `#` or the end), empty if absent."""
    return _folded(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to `?`, `#` or the end), empty if there is no `://`."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    *,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the best-matching `rule` (its host and path, or null) and the `verdict`.

    `rules` has the columns host, path and verdict. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by
    the longer host, then in favour of "block". If no rule matches, the verdict is `default`.

    A null or malformed URL has an empty host and path and matches no rule. Rules without a host or
    verdict are ignored, and a rule without a path matches all paths. IDs are only used to spread
    frequent URLs across partitions, so they may be null or duplicated.
    """
    aliased_pages = AliasedInput(pages)
    aliased_rules = AliasedInput(rules)
    url = aliased_pages[url_column].cast("string")
    parsed = aliased_pages.rows.withColumns(
        {
            "row": row_key(aliased_pages[id_column], url),
            "host": extract_host(url),
            "path": extract_path(url),
        }
    )
    host = _folded(aliased_rules["host"])
    path = F.coalesce(aliased_rules["path"], F.lit(""))
    rank = F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        (aliased_rules["verdict"] == "block").alias("blocks"),
        aliased_rules["verdict"].alias("verdict"),
        F.concat(host, path).alias("rule"),
    )
    ranked_rules = aliased_rules.rows.filter(
        (host != "") & aliased_rules["verdict"].isNotNull()
    ).select(
        _reversed_host_key(host).alias("site"), path.alias("path"), rank.alias("rank")
    )

    host_intervals = ranked_rules.select(
        F.col("site").alias("key"), F.col("site").alias("value")
    ).distinct()
    host_matches = _match_enclosing_intervals(
        parsed.select("row", "path", _reversed_host_key(F.col("host")).alias("key")),
        host_intervals,
    )

    path_key = F.concat("site", F.lit("?"), "path").alias("key")
    path_intervals = ranked_rules.groupBy(path_key).agg(F.max("rank").alias("value"))
    candidates = host_matches.select("row", "path", F.explode("open").alias("site"))
    path_matches = _match_enclosing_intervals(
        candidates.select("row", path_key), path_intervals
    )

    best_matches = path_matches.groupBy("row").agg(
        F.max(F.array_max("open")).alias("winner")
    )
    return aliased_pages.restore(
        parsed.join(best_matches, "row", "left"),
        "host",
        "path",
        rule=F.col("winner.rule"),
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )


def _folded(host: Column) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())


def _reversed_host_key(host: Column) -> Column:
    """Convert `www.example.com` to `com.example.www.`.

    The trailing dot prevents a rule for `example.com` from matching `myexample.com`.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _match_enclosing_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add `open` to each point: the values of the intervals enclosing its `key`, outermost first.

    An interval covers all keys prefixed by its own key and is pushed onto the stack where it
    begins. Each point takes the stack from the latest push and pops the intervals that have since
    ended. Range partitions are swept in parallel, each starting from the stack left by the
    preceding ones. Equal keys are salted by `row`, so a hot key spans many partitions.
    """
    push_events = _build_interval_stacks(intervals).withColumn("is_point", F.lit(False))
    events = points.withColumns({"is_point": F.lit(True), "tie": F.xxhash64("row")})
    events = events.unionByName(push_events, allowMissingColumns=True)
    events = events.repartitionByRange(
        shuffle_partitions(points), "key", "is_point", "tie"
    )
    events = materialize(events.withColumn("stretch", F.spark_partition_id()))

    # The single-partition window is safe: it sees at most one row per shuffle partition.
    last_push = F.max_by("stack", F.when(~F.col("is_point"), F.col("key"))).alias(
        "stack"
    )
    global_window = Window.partitionBy(F.lit(0)).orderBy("stretch")
    inherited_stack = F.last("stack", True).over(
        global_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_stacks = (
        events.groupBy("stretch")
        .agg(last_push)
        .select("stretch", inherited_stack.alias("start"))
    )

    sweep_window = Window.partitionBy("stretch").orderBy("key", "is_point")
    latest_stack = F.last("stack", True).over(
        sweep_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    point_stacks = (
        events.withColumn("stack", latest_stack)
        .filter("is_point")
        .join(initial_stacks, "stretch")
    )
    stack = F.coalesce("stack", "start")
    enclosing = F.filter(stack, lambda entry: F.col("key").startswith(entry["key"]))
    return point_stacks.select(*points.columns, enclosing["value"].alias("open"))


def _build_interval_stacks(intervals: DataFrame) -> DataFrame:
    """Build each interval's stack: all enclosing intervals, with the interval itself on top."""
    lengths = F.explode(F.sequence(F.lit(1), F.length("key"))).alias("length")
    prefixes = intervals.select("key", lengths).select(
        F.col("key").alias("inner"), F.left("key", "length").alias("key")
    )
    return (
        join_aggregate(prefixes, intervals, "key")
        .groupBy("inner")
        .agg(F.sort_array(F.collect_list(F.struct("key", "value"))).alias("stack"))
        .withColumnRenamed("inner", "key")
    )
