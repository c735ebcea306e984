"""Merkle tree fingerprints, with paragraphs as leaves and sections as internal nodes.

A paragraph ends at a line feed. Sections use content-defined chunking: each ends at a blank line or
at a paragraph whose digest is below a threshold, so an insertion changes only its own section.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.frames import AliasedInput
from tripyard.llm.words import SPANS
from tripyard.operators.relational import with_pushdown_barrier

# Section boundary threshold: one in eight digests starts with a lower hex digit.
_SECTION_END = "2"

_SPAN = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON = pa.struct({"likeness": pa.float64(), "removed": _SPAN, "added": _SPAN})


def with_fingerprints(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add each document's Merkle `tree` and its root hash, `fingerprint`, without a shuffle.

    Fingerprints are equal if and only if the texts are equal. Null text is treated as empty.
    """
    aliased = AliasedInput(docs)
    trees_df = aliased.rows.withColumn(
        "tree", merkle_tree(aliased[text_column].cast("string"))
    )
    return aliased.restore(trees_df, "tree", fingerprint=F.col("tree.root"))


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text as a struct of `root` and `sections`.

    Each section holds its `digest` and its paragraphs' `digests` and `sizes`. Sizes are in code
    points and include the line feed. Each level uses its own hash prefix for domain separation, so
    raw text cannot collide with a list of digests.
    """

    def build_leaf(line: Column) -> Column:
        return F.struct(
            _digest("p", line).alias("digest"), (F.length(line) + 1).alias("size")
        )

    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), build_leaf)
    return _let(
        _let(leaves, _build_sections),
        lambda sections: F.struct(
            _digest("t", F.array_join(sections["digest"], "")).alias("root"),
            sections.alias("sections"),
        ),
    )


def with_differences(df: DataFrame, **comparisons: tuple[str, str]) -> DataFrame:
    """Add a diff column for each named (old, new) pair of `merkle_tree` columns.

    Each diff has a `likeness` score from 0 to 1 and the `removed` and `added` code point spans.
    Equal roots short-circuit the comparison, and only unmatched sections are compared by paragraph.
    The score is the fraction of both texts covered by matching paragraphs, regardless of position.
    A repeated paragraph matches up to the lower of its two occurrence counts. The result is null if
    either tree is null.
    """

    @F.arrow_udf(f"likeness double, removed {SPANS}, added {SPANS}")
    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compare_trees(a.as_py(), b.as_py())
                for a, b in zip(old_trees, new_trees)
            ],
            _COMPARISON,
        )

    aliased = AliasedInput(df)
    tree_aliases = {
        aliased.alias(name) for pair in comparisons.values() for name in pair
    }
    trees_df = with_pushdown_barrier(
        aliased.rows, **{f"tree{alias}": F.col(alias) for alias in sorted(tree_aliases)}
    )
    differences = {
        name: compare(*(f"tree{aliased.alias(column)}" for column in pair))
        for name, pair in comparisons.items()
    }
    return aliased.restore(trees_df, **differences)


def _digest(prefix: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(prefix), content), 256)


def _let(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _build_sections(leaves: Column) -> Column:
    def get_section_end(leaf: Column, index: Column) -> Column:
        is_end = (
            (leaf["size"] == 1)
            | (leaf["digest"] < _SECTION_END)
            | (index + 1 == F.size(leaves))
        )
        return F.when(is_end, index + 1)

    def build_section(paragraphs: Column) -> Column:
        digest = _digest("s", F.array_join(paragraphs["digest"], "")).alias("digest")
        return F.struct(
            digest,
            paragraphs["digest"].alias("digests"),
            paragraphs["size"].alias("sizes"),
        )

    def split_leaves(ends: Column) -> Column:
        starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(leaves, start + 1, end - start)
        )

    return F.transform(
        _let(F.array_compact(F.transform(leaves, get_section_end)), split_leaves),
        build_section,
    )


def _compare_trees(old: dict | None, new: dict | None) -> dict | None:
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    diff_spans, sizes = {}, {}
    for change_type, tree, other in (("removed", old, new), ("added", new, old)):
        size = sum(sum(section["sizes"]) for section in tree["sections"])
        spans = _find_unmatched_spans(tree, other)
        sizes[change_type] = size, sum(end - start for start, end in spans)
        diff_spans[change_type] = [(start, min(end, size - 1)) for start, end in spans]
    total_size, changed_size = map(sum, zip(*sizes.values()))
    return {"likeness": 1 - changed_size / total_size, **diff_spans}


def _find_unmatched_spans(tree: dict, other: dict) -> list[list[int]]:
    """Return the merged spans of paragraphs in `tree` that have no match in `other`."""
    remaining_counts = Counter(
        digest for digest, _, _ in _differing_leaves(other, tree)
    )
    spans = []
    for digest, start, end in _differing_leaves(tree, other):
        if remaining_counts[digest]:
            remaining_counts[digest] -= 1
        elif spans and spans[-1][1] == start:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    return spans


def _differing_leaves(tree: dict, other: dict) -> Iterator[tuple[str, int, int]]:
    """Yield (digest, start, end) for each paragraph whose section has no match in `other`."""
    remaining_counts = Counter(section["digest"] for section in other["sections"])
    start = 0
    for section in tree["sections"]:
        if remaining_counts[section["digest"]]:
            remaining_counts[section["digest"]] -= 1
            start += sum(section["sizes"])
            continue
        for digest, size in zip(section["digests"], section["sizes"]):
            yield digest, start, start + size
            start += size
