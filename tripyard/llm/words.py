"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripyard.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    to_list_array,
    mix,
    parent_indices,
    pack,
    concat_ranges,
    unpack,
    whole,
)

SPANS = "array<struct<start: bigint, end: bigint>>"

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizerConfig(NamedTuple):
    """ASCII word separators, which must include a space, and whether to lowercase A-Z."""

    separators: bytes
    folds_case: bool


VERBATIM = TokenizerConfig(b" \t\n\v\f\r", folds_case=False)
CASELESS = TokenizerConfig(b" \t\n\v\f\r", folds_case=True)
NORMALISED = TokenizerConfig(
    bytes(code for code in range(128) if not chr(code).isalnum()), True
)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed from 0 across the batch. Nulls have no words."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, rule: TokenizerConfig):
        self._texts = whole(texts).cast(pa.string())
        space_terminated = pc.binary_join_element_wise(
            self._texts.fill_null(""), "", " "
        )
        self._bytes, self._byte_bounds = unpack(space_terminated, np.uint8)
        padded = self._bytes.tobytes() + b" " * 8
        self._folded = padded.lower() if rule.folds_case else padded
        byte_classes = bytes(code not in rule.separators for code in range(256))
        in_word = np.frombuffer(padded.translate(byte_classes), bool)
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.lengths = word_boundaries[1::2] - self.starts
        self.bounds = np.searchsorted(self.starts, self._byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, places: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position in `places`."""
        return np.searchsorted(self.bounds, places, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every `width`-word window that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_bytes(self.starts, self.lengths)

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, such as a word prefix."""
        hashes = mix(
            self._load(starts, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        word_idx = long_idx[parent_indices(n_tail_chunks)]
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tails = self._load(starts[word_idx] + offsets, lengths[word_idx] - offsets)
        tails = mix(mix(tails) + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_idx] = mix(
            hashes[long_idx]
            + np.add.reduceat(tails, counts_to_offsets(n_tail_chunks)[:-1])
        )
        return hashes

    def phrases(self, starts: np.ndarray, width: int) -> pa.BinaryArray:
        """Return the `width`-word n-gram at each start as bytes, with a space after each word."""
        positions = (starts[:, None] + np.arange(width)).ravel()
        sizes = self.lengths[positions] + 1
        phrase_bytes = np.frombuffer(self._folded, np.uint8)[
            concat_ranges(self.starts[positions], sizes)
        ]
        offsets = counts_to_offsets(sizes)
        phrase_bytes[offsets[1:] - 1] = ord(" ")
        return pack(phrase_bytes, offsets[::width])

    def cut(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Merge adjacent or overlapping word spans within each text and remove them.

        Returns the merged spans, the number of removed words and the remaining text for each
        input. Each span is removed with its trailing separators; everything else is preserved.
        """
        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        text_idx = self.text_of(starts)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        text_idx = text_idx[is_span_start]

        span_offsets = np.searchsorted(text_idx, np.arange(len(self.bounds)))
        first_word = self.bounds[text_idx]
        spans = pa.StructArray.from_arrays(
            [starts - first_word, ends - first_word], ["start", "end"]
        )
        n_removed = np.diff(counts_to_offsets(ends - starts)[span_offsets])

        next_word_start = np.append(self.starts, len(self._bytes))[ends]
        sizes = (
            np.minimum(next_word_start, self._byte_bounds[text_idx + 1] - 1)
            - self.starts[starts]
        )
        keep_mask = np.ones(len(self._bytes), bool)
        keep_mask[self._byte_bounds[1:] - 1] = False
        for byte_start, size in zip(self.starts[starts].tolist(), sizes.tolist()):
            keep_mask[byte_start : byte_start + size] = False
        offsets = (
            self._byte_bounds
            - np.arange(len(self.bounds))
            - counts_to_offsets(sizes)[span_offsets]
        )
        cleaned = pack(self._bytes[keep_mask], offsets).view(pa.string())
        cleaned = pc.if_else(self._texts.is_valid(), cleaned, None)
        return to_list_array(spans, span_offsets), pa.array(n_removed), cleaned

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        uint64_view = np.ndarray(
            len(self._folded) - 7, "<u8", self._folded, strides=(1,)
        )
        return uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]


class RollingHash:
    """Polynomial rolling hash over words, with constant cost per window regardless of its width."""

    BASE = 0xD1342543DE82EF93

    def __init__(self, word_hashes: np.ndarray):
        size = len(word_hashes)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(size, self.BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverses = np.full(size, pow(self.BASE, -1, 2**64), np.uint64).cumprod()

    def __call__(self, starts: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        return mix(
            (self._sums[starts + width] - self._sums[starts]) * self._inverses[starts]
        )
