"""Test Merkle fingerprints on synthetic texts."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import DOCS, random_text, table
from tripyard.llm.fingerprints import merkle_tree, with_differences, with_fingerprints


def compare(spark, pairs: list[tuple]) -> list:
    df = table(spark, {"old": "string", "new": "string"}, pairs)
    trees = df.withColumns({name: merkle_tree(F.col(name)) for name in df.columns})
    return [row.edit for row in with_differences(trees, edit=("old", "new")).collect()]


def test_root_hashes_match_iff_texts_match(spark):
    long_text = "\n".join(random_text(n, 3) for n in range(30_000))
    texts = [
        None,
        "",
        "\n",
        "a",
        "a",
        "a\n",
        "\na",
        "a\nb",
        "b\na",
        "a\n\nb",
        long_text,
        long_text + "!",
    ]
    docs = corpora.with_conflicting_columns(
        table(spark, DOCS, [(None, text) for text in texts])
    )
    actual = with_fingerprints(docs).drop("tree").collect()
    pairs = {(row.text or "", row.fingerprint) for row in actual}
    assert len(actual) == len(texts)
    assert len(pairs) == len(dict(pairs)) == len({root for _, root in pairs}) == 10
    corpora.assert_conflicting_columns_preserved(actual)

    digest = "a"
    for level in "pst":
        digest = sha256(f"{level}{digest}".encode()).hexdigest()
    assert dict(pairs)["a"] == digest


def test_insertion_is_located_and_changes_at_most_one_section(spark):
    lines = [f"é {random_text(n, 5)}" for n in range(200)]
    old = "\n".join(lines)
    new = "\n".join([*lines[:70], "brand new", *lines[70:]])
    [diff] = compare(spark, [(old, new)])
    assert diff.removed == []
    assert [new[start:end] for start, end in diff.added] == ["brand new\n"]

    trees = with_fingerprints(table(spark, DOCS, [(1, old), (2, new)])).collect()
    old_digests, new_digests = (
        {section.digest for section in row.tree.sections} for row in trees
    )
    assert len(old_digests) > 10 and len(old_digests - new_digests) <= 1


def test_similarity_is_length_weighted_fraction_of_matching_paragraphs(spark):
    rng = random.Random(0)
    lines = ["", "a", "bb", "ccc", *(random_text(n, 1) for n in range(8))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(200)]
    pairs = [*zip(texts, texts[1:]), (None, ""), ("x", "y")]
    for (old, new), diff in zip(pairs, compare(spark, pairs), strict=True):
        common_lines = Counter((old or "").split("\n")) & Counter(new.split("\n"))
        matched_chars = 2 * sum(
            (len(line) + 1) * count for line, count in common_lines.items()
        )
        assert diff.likeness == pytest.approx(
            matched_chars / (len(old or "") + len(new) + 2)
        )


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(table(spark, DOCS, [])).collect() == []
