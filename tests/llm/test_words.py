"""Tests for the byte-level word tokenizer, using regular expressions as the reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import fold, words_of
from tripyard.llm.arrays import HashSet, mix, pieces
from tripyard.llm.words import NORMALISED, VERBATIM, RollingHash, TokenizedTexts

TEXTS = st.lists(
    st.none() | st.text("aAÉé9😀\u00a0\0-_ \t\n\v", max_size=40), max_size=6
)


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    words = [
        word.decode()[:-1]
        for word in tokenized.phrases(np.arange(len(tokenized)), 1).to_pylist()
    ]
    return [
        words[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    column = pa.array(["sliced away", *texts], pa.string())[1:]
    assert decode_words(TokenizedTexts(column, VERBATIM)) == list(map(words_of, texts))
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert decode_words(TokenizedTexts(column, NORMALISED)) == [
        re.findall(pattern, fold(t)) for t in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("a\0", min_size=1, max_size=20), min_size=2, max_size=60))
def test_ngram_hashes_match_iff_ngrams_are_equal(vocabulary):
    tokenized = TokenizedTexts(pa.array([" ".join(vocabulary)] * 2), VERBATIM)
    starts = tokenized.window_starts(2)
    hashes = RollingHash(tokenized.hashes())(starts, 2).tolist()
    ngrams = tokenized.phrases(starts, 2).to_pylist()
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_cut_merges_spans_within_but_not_across_texts():
    tokenized = TokenizedTexts(pa.array(["a  b\nc d", None, " e f\tg "]), VERBATIM)
    spans, removed_counts, remaining_texts = tokenized.cut(
        np.array([4, 2, 3]), np.array([5, 4, 4])
    )
    assert spans.to_pylist() == [[{"start": 2, "end": 4}], [], [{"start": 0, "end": 1}]]
    assert removed_counts.to_pylist() == [2, 0, 1]
    assert remaining_texts.to_pylist() == ["a  b\n", None, " f\tg "]


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array(["x" * 3_000_000, None, "", "y" * 400_000, "z" * 400_000])
    chunks = [texts[chunk_slice] for chunk_slice in pieces(texts)]
    assert len(chunks) > 1 and pa.concat_arrays(chunks) == texts


def test_hash_set_finds_only_members():
    hashes = mix(np.arange(5_000, dtype=np.uint64))
    members = np.sort(hashes[::7])
    query_indices, member_indices = HashSet(members).find(hashes)
    assert query_indices.tolist() == list(range(0, 5_000, 7))
    assert (members[member_indices] == hashes[query_indices]).all()
    assert not len(HashSet(members[:0]).find(hashes)[0])
