"""Benchmark decontamination with a broadcast hash set of benchmark n-grams.

The corpus is scanned without a shuffle. Each n-gram's rolling hash is looked up in the set, and
candidate matches are verified against the benchmark's words to rule out hash collisions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.arrays import (
    HashSet,
    counts_to_offsets,
    to_list_array,
    parent_indices,
    pieces,
    concat_ranges,
    whole,
)
from tripyard.llm.frames import AliasedInput, byte_count, spread
from tripyard.llm.words import NORMALISED, SPANS, RollingHash, TokenizedTexts
from tripyard.scratch import materialize

BROADCAST_BYTES = 16 * 2**20
ITEM_OVERHEAD_BYTES = 32

_SCAN_RESULT_SCHEMA = {
    "n_words": "bigint",
    "hit_spans": SPANS,
    "n_hit": "bigint",
    "clean_text": "string",
    "item_ids": "array<string>",
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    text_column: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag n-grams of `window` words that also occur in a `benchmark` item (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter
    than `window` is a single n-gram; an item with no words matches nothing. Adds `n_words`,
    `hit_spans` (word offsets, end exclusive), `n_hit`, `clean_text` (the text with those spans
    removed), `item_ids` (distinct, sorted as strings) and `contaminated`.

    Rows are evaluated independently, and null text has no words. Items with a null id still match
    but are omitted from `item_ids`; items sharing an id are reported once. The benchmark size is
    computed eagerly. If it exceeds `broadcast_bytes`, the benchmark is hash-partitioned into shards
    of roughly that size and the corpus is scanned once per shard.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    aliased_benchmark = AliasedInput(benchmark)
    columns = (
        aliased_benchmark[name].cast("string").alias(name)
        for name in ("item_id", "text")
    )
    items_df = aliased_benchmark.rows.select(*columns).distinct()
    item_bytes = (
        byte_count(F.col("item_id")) + byte_count(F.col("text")) + ITEM_OVERHEAD_BYTES
    )
    n_shards = math.ceil(
        (items_df.agg(F.sum(item_bytes)).first()[0] or 1) / broadcast_bytes
    )

    aliased = AliasedInput(docs)
    df = aliased.rows.withColumns(
        {
            name: F.array().cast(_SCAN_RESULT_SCHEMA[name])
            for name in ("hit_spans", "item_ids")
        }
    )
    for shard in range(n_shards):
        if shard:
            df = materialize(df.select(*aliased.aliases, "hit_spans", "item_ids"))
        shard_df = items_df.filter(spread(n_shards, "item_id", "text") == shard)
        result = _scan_for_contamination(
            aliased[text_column].cast("string"), F.col("hit_spans"), shard_df, window
        )
        df = df.select(
            *aliased.aliases, F.col("item_ids").alias("earlier"), result.alias("found")
        )
        df = df.select("*", "found.*").withColumn(
            "item_ids", F.sort_array(F.array_union("earlier", "item_ids"))
        )
    return aliased.restore(df, *_SCAN_RESULT_SCHEMA, contaminated=F.col("n_hit") > 0)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    remove: str = "documents",
    text_column: str = "text",
) -> DataFrame:
    """Remove the "documents", or only the "spans", flagged by `find_contamination`.

    The input columns and all clean rows, including nulls and duplicates, are preserved.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f'remove is "documents" or "spans", not {remove!r}')
    aliased = AliasedInput(docs)
    df = aliased.rows.withColumn("text", aliased[text_column])
    flagged_df = find_contamination(df, benchmark, window)
    if remove == "documents":
        return aliased.restore(flagged_df.filter("NOT contaminated"))
    return aliased.restore(flagged_df, **{text_column: F.col("clean_text")})


def _scan_for_contamination(
    text: Column, previous_spans: Column, items_df: DataFrame, window: int
) -> Column:
    """Match text against the benchmark items, merging the hits with spans from previous scans."""
    table = items_df.toArrow()
    broadcast_ngrams = items_df.sparkSession.sparkContext.broadcast(
        (table, _hash_benchmark_ngrams(table, window))
    )

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _SCAN_RESULT_SCHEMA.items())
    )
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = _BenchmarkNgramIndex(*broadcast_ngrams.value)
        for texts, spans in batches:
            yield pa.concat_arrays(
                [index.mark(texts[chunk], spans[chunk]) for chunk in pieces(texts)]
            )

    return scan(text, previous_spans)


def _hash_benchmark_ngrams(
    items: pa.Table, window: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each n-gram width to the items' sorted n-gram hashes and their starting word offsets."""
    words = TokenizedTexts(items["text"], NORMALISED)
    rolling_hash = RollingHash(words.hashes())
    widths = np.minimum(words.counts, window)
    windows = {}
    for width in np.unique(widths[widths > 0]).tolist():
        starts = concat_ranges(
            words.bounds[:-1], np.where(widths == width, words.counts - width + 1, 0)
        )
        hashes = rolling_hash(starts, width)
        order = np.argsort(hashes)
        windows[width] = hashes[order], starts[order]
    return windows


class _BenchmarkNgramIndex:
    """Per-task lookup index over the broadcast benchmark n-grams."""

    def __init__(
        self, items: pa.Table, windows: dict[int, tuple[np.ndarray, np.ndarray]]
    ):
        self.ids = whole(items["item_id"])
        self.words = TokenizedTexts(items["text"], NORMALISED)
        self.windows = {
            width: (HashSet(hashes), starts)
            for width, (hashes, starts) in windows.items()
        }

    def mark(self, texts: pa.Array, previous_spans: pa.ListArray) -> pa.StructArray:
        words = TokenizedTexts(texts, NORMALISED)
        rolling_hash = RollingHash(words.hashes())
        text_offsets = np.repeat(
            words.bounds[:-1], previous_spans.value_lengths().to_numpy()
        )
        starts, ends = (
            [text_offsets + bound.to_numpy()]
            for bound in previous_spans.flatten().flatten()
        )
        text_item_pairs = [np.empty((0, 2), np.int64)]
        for width in self.windows:
            hit_starts, pairs = self._confirmed_hits(words, rolling_hash, width)
            starts.append(hit_starts)
            ends.append(hit_starts + width)
            text_item_pairs.append(pairs)

        text_idx, item_idx = np.unique(np.concatenate(text_item_pairs), axis=0).T
        ids = self.ids.take(item_idx)
        valid_text_idx = text_idx[ids.is_valid().to_numpy(zero_copy_only=False)]
        ids = to_list_array(
            ids.drop_null(), np.searchsorted(valid_text_idx, np.arange(len(texts) + 1))
        )
        span_results = words.cut(np.concatenate(starts), np.concatenate(ends))
        return pa.StructArray.from_arrays(
            [words.counts, *span_results, ids], list(_SCAN_RESULT_SCHEMA)
        )

    def _confirmed_hits(
        self, words: TokenizedTexts, rolling_hash: RollingHash, width: int
    ):
        """Return the start offsets and (text, item) index pairs of verified hits of one width."""
        hash_set, benchmark_starts = self.windows[width]
        starts = words.window_starts(width)
        hit_idx, slots = hash_set.find(rolling_hash(starts, width))
        starts = starts[hit_idx]

        # Rule out collisions: compare each distinct phrase with all benchmark n-grams of its hash.
        phrases = words.phrases(starts, width).dictionary_encode()
        hit_phrase_idx = phrases.indices.to_numpy()
        slots = slots[np.unique(hit_phrase_idx, return_index=True)[1]]
        n_candidates = (
            np.searchsorted(hash_set.members, hash_set.members[slots], "right") - slots
        )
        phrase_idx = parent_indices(n_candidates)
        candidate_starts = benchmark_starts[concat_ranges(slots, n_candidates)]
        is_match = pc.equal(
            phrases.dictionary.take(phrase_idx),
            self.words.phrases(candidate_starts, width),
        )
        is_match = is_match.to_numpy(zero_copy_only=False)
        matched_items = self.words.text_of(candidate_starts[is_match])
        n_items = np.bincount(phrase_idx[is_match], minlength=len(slots))

        text_idx, phrase_idx = np.unique(
            np.column_stack([words.text_of(starts), hit_phrase_idx]), axis=0
        ).T
        item_idx = matched_items[
            concat_ranges(counts_to_offsets(n_items)[phrase_idx], n_items[phrase_idx])
        ]
        pairs = np.column_stack([np.repeat(text_idx, n_items[phrase_idx]), item_idx])
        return starts[n_items[hit_phrase_idx] > 0], pairs
