"""Near-duplicate detection using MinHash LSH with tensored banding.

Each text gets `halves` half keys of a few minhashes each, and every pair of half keys is the key of
one LSH table (Andoni and Indyk, "Efficient algorithms for substring near neighbor problem", 2006).
By default, 128 minhashes cover 496 tables, where independent bands would need 3,968. Texts that
share a table key are candidates, and are linked only after verification on the full shingle sets.

Candidate pairs are never materialized. Texts are shuffled into *tiles* of bounded size, where probe
rows are compared with build rows, and each tile emits only the component merges it found. The first
pass compares each bucket's members with a pivot, which merges a cluster of close duplicates of any
size at linear cost. The second pass compares members still outside their bucket's main component
with all other members, so that no link is missed.

Intermediate tables grow with the corpus, so all joins are sort-merge joins and nothing is broadcast.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    run_start_mask,
    to_list_array,
    mix,
    pieces,
    concat_ranges,
    whole,
)
from tripyard.llm.frames import AliasedInput, byte_count, row_key, spread
from tripyard.llm.words import CASELESS, RollingHash, TokenizedTexts
from tripyard.operators.graph import connected_components
from tripyard.operators.relational import join_aggregate
from tripyard.scratch import materialize_large

ROW_OVERHEAD_BYTES = 512
BLOCKS_PER_BLOCK_GROUP = 64


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their sets of `shingle_words`-word shingles is
    at least `percent` percent. A tile holds about `tile_bytes` each of build rows and probe rows.
    """

    shingle_words: int = 5
    percent: int = 80
    halves: int = 32
    hashes_per_half: int = 4
    tile_bytes: int = 2**20
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.hashes_per_half, self.halves - 1, self.percent)
            < 1
        ):
            raise ValueError(
                f"Sizes must be positive, with at least two half keys: {self}"
            )

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two texts share no LSH bucket (about 1e-6 at 0.8 by default)."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * match_prob
        )


def near_duplicate_groups(
    docs: DataFrame,
    config: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the connected component) and `kept`.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text shorter than the shingle width forms one shingle. A null or blank text has no shingles
    and is never linked. Every row is evaluated on its own text, even if its id is null or
    duplicated. `kept` is true if the row's id equals `component_id`, which is null only if every id
    in the component is null.
    """
    source = AliasedInput(docs)
    grouped = _with_groups(
        source, source[id_column], source[text_column].cast("string"), config
    )
    return source.restore(grouped, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows that `near_duplicate_groups` keeps, deduplicated by id and text."""
    source = AliasedInput(docs)
    grouped = _with_groups(
        source, source[id_column], source[text_column].cast("string"), config
    )
    row_number = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    return source.restore(
        grouped.filter("kept").withColumn("copy", row_number).filter("copy = 1")
    )


def _with_groups(
    source: AliasedInput, doc_id: Column, text: Column, config: MinHash
) -> DataFrame:
    """Cluster one representative text per distinct shingle set, then join the result to all rows."""
    keyed = source.rows.withColumn("row", row_key(doc_id, text))
    weight = (byte_count(text) + ROW_OVERHEAD_BYTES).alias("weight")
    sketches = keyed.select(
        "row", weight, _minhash_sketch(text, config).alias("sketch")
    )
    sketches = materialize_large(sketches.select("row", "weight", "sketch.*"))
    distinct_sets = materialize_large(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct("row", "weight", "halves")).alias("one"),
            F.min("row.id").alias("id"),
        )
        .select("digest", "id", "one.*", F.monotonically_increasing_id().alias("node"))
    )
    members = materialize_large(_bucket_members(distinct_sets))
    candidates = distinct_sets.join(members.select("node").distinct(), "node").hint(
        "merge"
    )
    texts = candidates.join(
        keyed.select("row", text.alias("text")), "row"
    ).dropDuplicates(["row"])
    texts = materialize_large(texts.select("node", "id", "weight", "halves", "text"))

    labelled = texts.select("node", "id").join(
        _verify_candidate_groups(members, texts, config), "node"
    )
    labelled = materialize_large(labelled)
    min_ids = labelled.groupBy("label").agg(F.min("id").alias("lowest"))
    node_min_ids = join_aggregate(labelled, min_ids, "label").select("node", "lowest")
    components = distinct_sets.join(node_min_ids, "node", "left")
    components = components.select("digest", F.coalesce("lowest", "id").alias("lowest"))
    assignments = sketches.select("row", "n_shingles", "digest").join(
        components, "digest", "left"
    )
    assignments = assignments.groupBy("row").agg(
        F.min("n_shingles").alias("n_shingles"),
        F.min(F.coalesce("lowest", "row.id")).alias("component_id"),
    )
    assignments = materialize_large(assignments)
    return keyed.join(assignments, "row").withColumn(
        "kept", doc_id.eqNullSafe(F.col("component_id"))
    )


def _bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and `pivot` (the smallest node) for buckets with multiple members.

    A table key can be shared only if both of its halves are, so most texts generate no keys.
    Buckets with identical members are deduplicated.
    """
    half_keys = distinct_sets.select("node", F.explode("halves").alias("half"))
    shared_half_keys = (
        half_keys.groupBy("half").count().filter("count > 1").select("half")
    )
    entries = (
        join_aggregate(half_keys, shared_half_keys, "half")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("half")).alias("halves"))
        .select("node", "halves", F.posexplode("halves").alias("place", "second"))
        .select(
            "node",
            "second",
            F.explode(F.slice("halves", 1, F.col("place"))).alias("first"),
        )
        .select(F.xxhash64("first", "second").alias("bucket"), "node")
    )
    buckets = (
        entries.groupBy("bucket")
        .agg(
            F.min("node").alias("pivot"),
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        .filter("size > 1")
        .groupBy("pivot", "size", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    return entries.join(buckets.select("bucket", "pivot").hint("merge"), "bucket")


def _verify_candidate_groups(
    members: DataFrame, texts: DataFrame, config: MinHash
) -> DataFrame:
    """Return the connected component `label` of each candidate `node`, using only verified edges."""
    weights = texts.select("node", "weight")

    def merge_components(
        labels: DataFrame, build_rows: DataFrame, probe_rows: DataFrame
    ) -> DataFrame:
        probe_rows = materialize_large(probe_rows.join(weights, "node"))
        if probe_rows.isEmpty():
            return labels
        tiles = _build_comparison_tiles(
            build_rows, probe_rows, texts.join(labels, "node"), config.tile_bytes
        )
        edges = tiles.groupBy("block", "shift").applyInArrow(
            lambda tile: _find_similar_pairs(tile, config), "tail bigint, head bigint"
        )
        components = connected_components(edges).toDF("label", "merged")
        merged = labels.join(components, "label", "left")
        return materialize_large(
            merged.select("node", F.coalesce("merged", "label").alias("label"))
        )

    # The first pass uses one block per pivot, regardless of how many buckets share that pivot.
    pivot_blocks = members.select("node", F.col("pivot").alias("block")).distinct()
    labels = texts.select("node", F.col("node").alias("label"))
    labels = merge_components(
        labels,
        pivot_blocks.filter("node = block"),
        pivot_blocks.filter("node != block"),
    )

    node_blocks = materialize_large(
        _assign_blocks(members, labels, weights, config.tile_bytes)
    )
    member_blocks = materialize_large(members.drop("pivot").join(node_blocks, "node"))
    return merge_components(
        labels,
        node_blocks.select("node", _block_key()),
        _route_probes_to_blocks(member_blocks),
    )


def _assign_blocks(
    members: DataFrame, labels: DataFrame, weights: DataFrame, tile_bytes: int
) -> DataFrame:
    """Add each node's build-side block to `labels`: a block group (`wing`) and an index (`door`).

    A component's partition key (`home`) is the smallest pivot within two hops of its nodes.
    Components with the same key tend to share buckets, so they are co-located. Each partition is
    split into blocks according to its size (`home_bytes`).
    """
    min_pivots = members.groupBy("node").agg(F.min("pivot").alias("pivot"))
    components = materialize_large(
        join_aggregate(min_pivots, min_pivots.toDF("pivot", "home"), "pivot")
        .join(labels.join(weights, "node").hint("merge"), "node")
        .groupBy("label")
        .agg(F.min("home").alias("home"), F.sum("weight").alias("weight"))
    )
    sizes = components.groupBy("home").agg(
        _tile_count(tile_bytes), F.sum("weight").alias("home_bytes")
    )
    block_index = spread(F.col("parts"), "node")
    return join_aggregate(
        labels, join_aggregate(components, sizes, "home"), "label"
    ).select(
        *labels.columns,
        "home",
        "home_bytes",
        F.xxhash64("home", F.floor(block_index / BLOCKS_PER_BLOCK_GROUP)).alias("wing"),
        (block_index % BLOCKS_PER_BLOCK_GROUP).alias("door"),
    )


def _route_probes_to_blocks(member_blocks: DataFrame) -> DataFrame:
    """Pair each `node` outside a bucket's main component with every `block` it must probe.

    These nodes probe the bucket's main component, and are compared with each other in the larger
    of their two partitions. The blocks of a block group are encoded as a bitmask (`doors`), so a
    node's targets from hundreds of buckets are combined before the explode, and large buckets are
    pre-aggregated before the shuffle.
    """
    split_buckets = (
        member_blocks.groupBy("bucket", "label", "home")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label", "home")).alias("main"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    block_groups = member_blocks.groupBy(
        "bucket", "home", "wing", F.col("home_bytes").alias("host_bytes")
    )
    block_masks = join_aggregate(
        block_groups.agg(F.expr("bit_or(shiftleft(1L, door)) AS doors")),
        split_buckets,
        "bucket",
    )
    block_indices = F.sequence(F.lit(0), F.lit(BLOCKS_PER_BLOCK_GROUP - 1))
    target_indices = F.filter(
        block_indices, lambda index: F.getbit("doors", index) == 1
    )
    return (
        join_aggregate(
            member_blocks.select("bucket", "node", "label", "home_bytes"),
            block_masks,
            "bucket",
        )
        .filter(
            "label != main.label AND (home = main.home OR host_bytes >= home_bytes)"
        )
        .groupBy("node", "wing")
        .agg(F.bit_or("doors").alias("doors"))
        .withColumn("door", F.explode(target_indices))
        .select("node", _block_key())
    )


def _build_comparison_tiles(
    build_rows: DataFrame, probe_rows: DataFrame, payload: DataFrame, tile_bytes: int
) -> DataFrame:
    """Assign texts to tiles so that each probe row shares a tile with all build rows of its `block`.

    Probe rows are salted by `shift`, and build rows (`is_host`) are replicated to every salt value.
    Blocks with no probe rows are dropped.
    """
    tagged_rows = build_rows.withColumn("is_host", F.lit(True)).unionByName(
        probe_rows.select("node", "block", F.lit(False).alias("is_host"))
    )
    salts = F.when(
        F.col("is_host"), F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array(spread(F.col("parts"), "node", "block")))
    return (
        join_aggregate(
            tagged_rows,
            probe_rows.groupBy("block").agg(_tile_count(tile_bytes)),
            "block",
        )
        .join(payload.hint("merge"), "node")
        .select(
            "block",
            F.explode(salts).alias("shift"),
            "is_host",
            "label",
            "halves",
            "text",
        )
    )


def _tile_count(tile_bytes: int) -> Column:
    return F.ceil(F.sum("weight") / tile_bytes).cast("int").alias("parts")


def _block_key() -> Column:
    return F.xxhash64("wing", "door").alias("block")


def _find_similar_pairs(tile: pa.Table, config: MinHash) -> pa.Table:
    """Compare probe rows with candidate build rows in other components and return merge edges."""
    shingles, offsets = _shingle_sets(tile["text"], config.shingle_words)
    vocabulary, shingles = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    in_probe = np.zeros(len(vocabulary), bool)
    half_keys = whole(tile["halves"]).flatten().to_numpy().reshape(len(tile), -1)
    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    is_build = tile["is_host"].to_numpy()

    for probe in np.flatnonzero(~is_build):
        candidates = np.flatnonzero(is_build & (labels != labels[probe]))
        candidates = candidates[
            np.count_nonzero(half_keys[candidates] == half_keys[probe], axis=1) >= 2
        ]
        if not len(candidates):
            continue
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = True
        matches = in_probe[
            shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_probe[probe_shingles] = False
        overlap = np.add.reduceat(
            matches, counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        verified = candidates[
            100 * overlap
            >= config.percent * (sizes[candidates] + len(probe_shingles) - overlap)
        ]
        if len(verified):
            labels_to_merge = np.unique(labels[np.append(verified, probe)])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge[0]

    changed = labels != initial_labels
    return pa.table({"tail": initial_labels[changed], "head": labels[changed]})


def _minhash_sketch(text: Column, config: MinHash) -> Column:
    """Compute the size of a text's shingle set, a 128-bit digest of the set, and its half keys."""
    rng = np.random.default_rng(config.seed)
    shape = (config.hashes_per_half, config.halves)
    multipliers = rng.integers(2**32, size=shape, dtype=np.uint32) | 1

    def sketch_chunk(texts: pa.Array) -> pa.StructArray:
        shingles, offsets = _shingle_sets(texts, config.shingle_words)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        hashes32 = (shingles >> 32).astype(np.uint32) | 1
        half_keys = np.arange(config.halves, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in multipliers:
            minhashes = [
                np.minimum.reduceat(hashes32 * multiplier, starts) for multiplier in row
            ]
            half_keys = mix(half_keys + np.column_stack(minhashes))
        digest = np.column_stack(
            [np.add.reduceat(x, starts) for x in (shingles, mix(shingles))]
        )
        columns = [
            to_list_array(
                keys.ravel().view(np.int64),
                counts_to_offsets(sizes > 0) * keys.shape[1],
            )
            for keys in (digest, half_keys)
        ]
        return pa.StructArray.from_arrays(
            [sizes, *columns], ["n_shingles", "digest", "halves"]
        )

    @F.arrow_udf("n_shingles bigint, digest array<bigint>, halves array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketch_chunk(texts[chunk]) for chunk in pieces(texts)])

    return sketch(text)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, plus the per-text offsets."""
    words = TokenizedTexts(texts, CASELESS)
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    offsets = counts_to_offsets(counts)
    shingles = RollingHash(words.hashes())(starts, np.repeat(widths, counts))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], counts_to_offsets(distinct_mask)[offsets]
