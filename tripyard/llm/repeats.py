"""Substring deduplication with fixed-block anchors.

Split every text into blocks of half a window. Each occurrence of a repeated window then contains a
whole block, and that block equals a rolling window of the other occurrence. The steps are:

1. Index the blocks, and probe them with every rolling window of their size. A probe is four bytes
   and carries no position, because the other occurrence is found through a block of its own.
2. Extend each matched block to the full windows around it, and keep the extensions that match an
   extension of another hit. Hits are matched by fingerprint, never pairwise.
3. Merge the matched extensions into maximal repeated spans and remove them.

Texts are shuffled once, into size-bounded batches (the `lot` column) that all three steps read, and
a word is addressed by its position in its batch. Fingerprints are hash-partitioned into buckets.
Each batch resolves its internal duplicates locally and emits each fingerprint once, so even a
passage that occurs in a third of all texts does not skew the buckets.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    mix,
    pack,
    concat_ranges,
    unpack,
)
from tripyard.llm.frames import AliasedInput, byte_count, shuffle_partitions, spread
from tripyard.llm.words import SPANS, VERBATIM, RollingHash, TokenizedTexts

BATCH_BYTES = 6 * 2**20
BATCHES_PER_BUCKET = 8
ROW_OVERHEAD_BYTES = 64

# `tags` holds packed fingerprints and `places` holds packed word positions. A message with both is
# a lookup, one with only `tags` holds probes, and one with only `places` lists known duplicates.
_MESSAGE_SCHEMA = "bucket int, lot int, tags binary, places binary"


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    lot_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove every span of at least `window` words that also occurs at another position.

    Duplicates are detected on the original input and all occurrences are removed, including those
    within a single text. Words are split on ASCII whitespace and compared verbatim. Returns the
    cleaned text column with `n_words`, `n_removed` and `removed_spans` (word offsets, end exclusive).

    A null text stays null and has no words. Texts shorter than a window are left unchanged.
    Duplicate rows are treated like any other repeat. IDs are only used for partitioning, so they
    may be null or duplicated. There are no false negatives, and two different windows collide only
    if both their bucket and an independent 64-bit fingerprint match. A task needs about 25 times
    the batch size `lot_bytes` in memory; larger batches produce fewer, larger messages.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    aliased = AliasedInput(docs)
    text = aliased[text_column].cast("string")
    total_bytes = (
        aliased.rows.agg(F.sum(byte_count(text) + ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    n_tasks = min(shuffle_partitions(docs), math.ceil(32 * total_bytes / lot_bytes))
    n_batches = max(n_tasks, math.ceil(total_bytes / lot_bytes))
    search = _AnchorSearch(
        window, n_buckets=max(n_tasks, n_batches // BATCHES_PER_BUCKET)
    )

    other_columns = [
        alias for alias in aliased.aliases if alias != aliased.alias(text_column)
    ]
    batch_id = spread(n_batches, aliased[id_column], text).alias("lot")
    batches = aliased.rows.select(
        batch_id, text.alias("text"), F.struct(*other_columns).alias("rest")
    )

    def cogroup_with_batches(
        matches: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        realiased = batches.toDF(*batches.columns)
        return (
            realiased.groupBy("lot")
            .cogroup(matches.groupBy("lot"))
            .applyInArrow(func, schema)
        )

    probes = batches.groupBy("lot").applyInArrow(
        lambda batch: search.probe(batch), _MESSAGE_SCHEMA
    )
    hits = _find_duplicate_positions(probes, np.uint32)
    extensions = cogroup_with_batches(
        hits, lambda batch, matches: search.extend(batch, matches), _MESSAGE_SCHEMA
    )
    output_template = batches.select(
        "rest",
        "text",
        *(F.lit(None).cast("bigint").alias(name) for name in ("n_words", "n_removed")),
        F.lit(None).cast(SPANS).alias("removed_spans"),
    )
    repeats = _find_duplicate_positions(extensions, np.uint64)
    cleaned = cogroup_with_batches(
        repeats,
        lambda batch, matches: search.cut(batch, matches),
        output_template.schema,
    )
    return aliased.restore(
        cleaned.select("*", "rest.*"),
        "n_words",
        "n_removed",
        "removed_spans",
        **{text_column: F.col("text")},
    )


class _AnchorSearch:
    """Per-batch deduplication steps. Each sorts by text so word positions agree across steps."""

    def __init__(self, window: int, n_buckets: int):
        self.window = window
        self.block = (window + 1) // 2
        self.n_buckets = n_buckets

    def probe(self, batch: pa.Table) -> pa.Table:
        """Emit the blocks as index entries and all other rolling windows as probes."""
        words = TokenizedTexts(batch["text"].sort(), VERBATIM)
        n_windows = np.where(
            words.counts >= self.window, words.counts - self.block + 1, 0
        )
        starts = concat_ranges(words.bounds[:-1], n_windows)
        is_block = concat_ranges(0, n_windows) % self.block == 0
        keys = RollingHash(words.hashes())(starts, self.block) % np.uint64(
            self.n_buckets << 32
        )
        blocks = keys[is_block]
        probes = np.sort(keys[~is_block])
        probes = probes[run_start_mask(probes)]
        index = self._ask(
            batch, blocks >> 32, blocks.astype(np.uint32), starts[is_block]
        )
        return pa.concat_tables(
            [index, _build_messages(batch, probes >> 32, probes.astype(np.uint32))]
        )

    def extend(self, batch: pa.Table, matches: pa.Table) -> pa.Table:
        """Extend each matched block to every full window that contains no earlier block."""
        words = TokenizedTexts(batch["text"].sort(), VERBATIM)
        hits = _unpack_positions(matches)
        text_idx = words.text_of(hits)
        first_start = np.maximum(hits - self.block + 1, words.bounds[text_idx])
        last_start = np.minimum(hits, words.bounds[text_idx + 1] - self.window)
        starts = concat_ranges(first_start, np.maximum(last_start - first_start + 1, 0))
        hashes = words.hashes()
        buckets = RollingHash(mix(hashes))(starts, self.window) % np.uint64(
            self.n_buckets
        )
        return self._ask(
            batch, buckets, RollingHash(hashes)(starts, self.window), starts
        )

    def cut(self, batch: pa.Table, matches: pa.Table) -> pa.Table:
        """Merge the repeated windows into spans and remove them from the texts."""
        batch = batch.sort_by("text")
        words = TokenizedTexts(batch["text"], VERBATIM)
        starts = _unpack_positions(matches)
        spans, n_removed, cleaned = words.cut(starts, starts + self.window)
        names = ["rest", "text", "n_words", "n_removed", "removed_spans"]
        return pa.table(
            [batch["rest"], cleaned, pa.array(words.counts), n_removed, spans], names
        )

    def _ask(
        self,
        batch: pa.Table,
        buckets: np.ndarray,
        fingerprints: np.ndarray,
        places: np.ndarray,
    ):
        """Emit lookups for fingerprints unique in the batch, and probes and matches for the rest."""
        order = np.lexsort((fingerprints, buckets))
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        places = places[order].astype(np.uint32)
        is_first = run_start_mask(buckets) | run_start_mask(fingerprints)
        is_unique = is_first & np.roll(is_first, -1)
        is_first_duplicate = is_first & ~is_unique
        local_matches = np.sort(places[~is_unique])
        passthrough_buckets = np.full(
            len(local_matches), batch["lot"][0].as_py() % self.n_buckets
        )
        return pa.concat_tables(
            [
                _build_messages(
                    batch,
                    buckets[is_unique],
                    fingerprints[is_unique],
                    places[is_unique],
                ),
                _build_messages(
                    batch, buckets[is_first_duplicate], fingerprints[is_first_duplicate]
                ),
                _build_messages(batch, passthrough_buckets, places=local_matches),
            ]
        )


def _find_duplicate_positions(
    messages: DataFrame, fingerprint_dtype: type
) -> DataFrame:
    """Return each batch's positions whose fingerprint is duplicated in its bucket or locally."""

    def match_bucket(bucket: pa.Table) -> pa.Table:
        seen = np.sort(unpack(bucket["tags"].drop_null(), fingerprint_dtype)[0])
        lookups = bucket.drop_null()
        fingerprints, offsets = unpack(lookups["tags"], fingerprint_dtype)
        next_idx = np.searchsorted(seen, fingerprints) + 1
        is_duplicate = (next_idx < len(seen)) & (
            seen.take(next_idx, mode="clip") == fingerprints
        )
        positions = pack(
            unpack(lookups["places"], np.uint32)[0][is_duplicate],
            counts_to_offsets(is_duplicate)[offsets],
        )
        matches = pa.table({"lot": lookups["lot"], "places": positions})
        local_matches = bucket.filter(bucket["tags"].is_null())
        local_matches = pa.table(
            {
                "lot": local_matches["lot"],
                "places": local_matches["places"].cast(pa.binary()),
            }
        )
        return pa.concat_tables(
            [matches.filter(pc.not_equal(positions, b"")), local_matches]
        )

    return messages.groupBy("bucket").applyInArrow(
        match_bucket, "lot int, places binary"
    )


def _build_messages(
    batch: pa.Table,
    buckets: np.ndarray,
    fingerprints: np.ndarray | None = None,
    places: np.ndarray | None = None,
) -> pa.Table:
    """Build one message per bucket. The entries must already be sorted by bucket."""
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(bucket_starts, len(buckets))
    payload = {
        name: (
            pa.nulls(len(bucket_starts), pa.binary())
            if values is None
            else pack(values, offsets)
        )
        for name, values in (("tags", fingerprints), ("places", places))
    }
    batch_ids = pa.repeat(batch["lot"][0], len(bucket_starts))
    return pa.table(
        {"bucket": buckets[bucket_starts].astype(np.int32), "lot": batch_ids, **payload}
    )


def _unpack_positions(matches: pa.Table) -> np.ndarray:
    return np.sort(unpack(matches["places"], np.uint32)[0]).astype(np.int64)
