"""Document quality classification using co-training (Blum and Mitchell, 1998).

One model uses *content* features: words and their suffixes. The other uses *metadata* features:
source, language, size and layout. In each round, both score all unlabelled documents, and each adds
the other's high-confidence predictions to its training set as pseudo-labels. Held-out labelled rows
are used to calibrate the two views and fit their weights in the final score.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.arrays import mix, parent_indices, pack, pieces, unpack
from tripyard.llm.frames import AliasedInput, spread
from tripyard.llm.linear import (
    LogisticModel,
    fit_logistic,
    sample_labelled_rows,
    sigmoid,
)
from tripyard.llm.words import VERBATIM, TokenizedTexts
from tripyard.operators.relational import first_per_key, union_all
from tripyard.scratch import materialize

VIEWS = ("content", "metadata")
CONTENT_HASH_BUCKETS = 512
ORIGIN_HASH_BUCKETS = 64
N_LAYOUT_FEATURES = 9
CALIBRATION_SHARE = 4
PENALTIES = {"content": 0.05, "metadata": 0.1}

# Byte classes whose relative frequencies are used as layout features.
_BYTE_CLASS_PREDICATES = (
    bytes.isupper,
    bytes.isdigit,
    lambda byte: byte.isascii() and not byte.isalnum(),
)


class ViewModel(NamedTuple):
    """A classifier for one feature view, and the model that calibrates its log-odds."""

    model: LogisticModel
    calibration: LogisticModel
    n_pseudo_labels: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.calibration.log_odds(self.model.log_odds(features)[:, None])


class QualityModel(NamedTuple):
    """The two view models, their blending model and the columns identifying a document's origin."""

    views: dict[str, ViewModel]
    blend: LogisticModel
    origin_columns: tuple[str, ...]

    def scores(self, features: pa.StructArray) -> pa.StructArray:
        logits = [
            self.views[view].log_odds(
                _unpack_feature_matrix(features.field(view), view)
            )
            for view in VIEWS
        ]
        logits.append(self.blend.log_odds(np.column_stack(logits)))
        return pa.StructArray.from_arrays(list(map(sigmoid, logits)), [*VIEWS, "blend"])


_SCORES_SCHEMA = "content double, metadata double, blend double"


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    exchanges: int = 3,
    confidence: float = 0.95,
    pseudo_labels_per_exchange: int = 2_000,
    max_training_rows: int = 12_000,
    seed: int = 0,
    origin_columns: Sequence[str] = ("source", "lang"),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit both views on the 0/1 `label_column` of `labels`, then co-train them on pseudo-labels.

    At most `max_training_rows` labelled rows are used, and all other documents count as unlabelled.
    In each round, each view gives the other a seeded sample of up to `pseudo_labels_per_exchange`
    predictions that meet `confidence`, stratified to match the labelled class balance. Texts are
    read once; each round scans the materialized features.

    Rows with a null id or label are unlabelled, labelled rows are deduplicated by id, and null or
    blank texts are excluded from training. Without labels, the model always predicts 0.5.
    """
    source = AliasedInput(docs)
    text = source[text_column].cast("string")
    doc_id = source[id_column]

    @F.arrow_udf("content binary, metadata binary")
    def featurize(texts: pa.Array, origins: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract_features(texts[chunk], origins[chunk]) for chunk in pieces(texts)]
        )

    featurized = materialize(
        source.rows.filter(text.rlike(r"\S")).select(
            doc_id.alias("id"),
            F.xxhash64(doc_id, text).alias("row"),
            (spread(CALIBRATION_SHARE, text) == 0).alias("calibrates"),
            featurize(text, _origin_hash_buckets(source, origin_columns)).alias(
                "features"
            ),
        )
    )
    sample = sample_labelled_rows(
        featurized,
        F.col("id"),
        labels,
        id_column,
        [label_column],
        max_training_rows,
        seed,
    )
    sample = materialize(first_per_key(sample, ["id"], ["row"]))
    unlabelled = featurized.join(F.broadcast(sample.select("id")), "id", "left_anti")
    sample = sample.select(
        "row", "features", F.col("labels")[0].alias("label"), "calibrates"
    )
    held_out, train = (
        sample.filter(F.col("calibrates") == flag)
        .drop("calibrates")
        .toArrow()
        .sort_by("row")
        for flag in (True, False)
    )

    train_sets = dict.fromkeys(VIEWS, train)
    model = _fit_quality_model(train_sets, len(train), held_out, origin_columns)
    positive_rate = train["label"].to_numpy().sum() / max(len(train), 1)
    n_positive = round(pseudo_labels_per_exchange * positive_rate)
    quotas = {1: n_positive, 0: pseudo_labels_per_exchange - n_positive}
    for round_index in range(exchanges):
        pseudo_labels = _select_confident_rows(
            unlabelled, model, confidence, quotas, F.lit([seed, round_index])
        )
        if not len(pseudo_labels):
            break
        for teacher, student in (VIEWS, VIEWS[::-1]):
            already_added = np.isin(
                pseudo_labels["row"].to_numpy(), train_sets[student]["row"].to_numpy()
            )
            new_rows = pseudo_labels.filter(
                (pseudo_labels["teacher"].to_numpy() == teacher) & ~already_added
            )
            new_rows = new_rows.select(train.column_names).cast(train.schema)
            train_sets[student] = pa.concat_tables([train_sets[student], new_rows])
        model = _fit_quality_model(train_sets, len(train), held_out, origin_columns)
    return model


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add calibrated `content_score` and `metadata_score`, the blended `quality_score` and `keep`.

    `keep` is true if the blended score is at least `threshold`. Each row is scored independently on
    its full text, without a shuffle. A null or blank text scores 0. A null origin is treated as a
    regular category.
    """

    @F.arrow_udf(_SCORES_SCHEMA)
    def score(texts: pa.Array, origins: pa.Array) -> pa.Array:
        features = (
            _extract_features(texts[chunk], origins[chunk]) for chunk in pieces(texts)
        )
        return pa.concat_arrays(list(map(model.scores, features)))

    source = AliasedInput(docs)
    text = source[text_column].cast("string")
    scores = score(text, _origin_hash_buckets(source, model.origin_columns))
    scored = source.rows.withColumns({"scores": scores, "has_words": text.rlike(r"\S")})
    content, metadata, blend = (
        F.when(F.col("has_words"), F.col("scores")[name]).otherwise(0.0)
        for name in (*VIEWS, "blend")
    )
    return source.restore(
        scored,
        content_score=content,
        metadata_score=metadata,
        quality_score=blend,
        keep=blend >= threshold,
    )


def _select_confident_rows(
    unlabelled: DataFrame,
    model: QualityModel,
    confidence: float,
    quotas: dict[int, int],
    seed: Column,
) -> pa.Table:
    """Score all unlabelled rows and collect each view's quota of confident predictions per class."""

    @F.arrow_udf(_SCORES_SCHEMA)
    def score(features: pa.Array) -> pa.Array:
        return model.scores(features)

    scored = materialize(unlabelled.select("row", score("features").alias("scores")))
    sampled = union_all(
        scored.filter(F.abs(F.col("scores")[view] - label) <= 1 - confidence)
        .orderBy(F.xxhash64(seed, F.lit(view), "row"))
        .limit(quota)
        .select("row", F.lit(label).alias("label"), F.lit(view).alias("teacher"))
        for view in VIEWS
        for label, quota in quotas.items()
    )
    pseudo_labels = unlabelled.select("row", "features").join(
        F.broadcast(sampled), "row"
    )
    pseudo_labels = first_per_key(
        pseudo_labels, ["row", "teacher"], ["label", "features"]
    )
    return pseudo_labels.toArrow().sort_by("row")


def _fit_quality_model(
    train_sets: dict[str, pa.Table],
    n_labelled: int,
    held_out: pa.Table,
    origin_columns: Sequence[str],
) -> QualityModel:
    """Fit each view on its training set, then calibrate and blend the views on the held-out set."""
    labels = held_out["label"].to_numpy()
    # Platt scaling targets: the fewer rows a class has, the further it is smoothed from 0 or 1.
    targets = np.where(
        labels, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )
    can_calibrate = 0 < labels.sum() < len(labels)

    def fit_calibrator(logits: np.ndarray) -> LogisticModel:
        uncalibrated = LogisticModel(np.full(logits.shape[1], 1 / logits.shape[1]), 0.0)
        return fit_logistic(logits, targets, 0.1) if can_calibrate else uncalibrated

    views, calibrated_logits = {}, []
    for view, rows in train_sets.items():
        x_train, x_held_out = (
            _unpack_feature_matrix(t.flatten()[f"features.{view}"], view)
            for t in (rows, held_out)
        )
        model = fit_logistic(x_train, rows["label"].to_numpy(), PENALTIES[view])
        views[view] = ViewModel(
            model,
            fit_calibrator(model.log_odds(x_held_out)[:, None]),
            len(rows) - n_labelled,
        )
        calibrated_logits.append(views[view].log_odds(x_held_out))
    return QualityModel(
        views, fit_calibrator(np.column_stack(calibrated_logits)), tuple(origin_columns)
    )


def _origin_hash_buckets(source: AliasedInput, columns: Sequence[str]) -> Column:
    buckets = (
        spread(ORIGIN_HASH_BUCKETS, F.lit(name), source[name]) for name in columns
    )
    return F.array(*buckets).cast("array<int>")


def _extract_features(texts: pa.Array, origins: pa.ListArray) -> pa.StructArray:
    """Extract both feature views as packed binary: uint8 for content and float32 for metadata."""
    words = TokenizedTexts(texts, VERBATIM)
    metadata = np.zeros(
        (len(texts), ORIGIN_HASH_BUCKETS + N_LAYOUT_FEATURES), np.float32
    )
    metadata[
        parent_indices(origins.value_lengths().to_numpy()), origins.flatten().to_numpy()
    ] = 0.25
    metadata[:, ORIGIN_HASH_BUCKETS:] = _layout_features(texts, words.counts)
    packed = [
        pack(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])
        for matrix in (_content_features(words), metadata)
    ]
    return pa.StructArray.from_arrays(packed, VIEWS)


def _content_features(words: TokenizedTexts) -> np.ndarray:
    """Hash words and two-byte suffixes into buckets; return sqrt frequencies scaled to 0-255."""
    suffix_lengths = np.minimum(words.lengths, 2)
    suffix_hashes = mix(
        words.hash_bytes(words.starts + words.lengths - suffix_lengths, suffix_lengths)
    )
    buckets = (np.stack([words.hashes(), suffix_hashes]) % CONTENT_HASH_BUCKETS).view(
        np.int64
    )
    flat_indices = (
        buckets + parent_indices(words.counts) * CONTENT_HASH_BUCKETS
    ).ravel()
    counts = np.bincount(
        flat_indices, minlength=len(words.counts) * CONTENT_HASH_BUCKETS
    )
    frequencies = (
        counts.reshape(-1, CONTENT_HASH_BUCKETS)
        / np.maximum(2 * words.counts, 1)[:, None]
    )
    return np.rint(255 * np.sqrt(frequencies)).astype(np.uint8)


def _layout_features(texts: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """Compute size, mean line and word length, compression ratio and byte distribution features."""
    data, offsets = unpack(texts.fill_null(""), np.uint8)
    doc_bytes = np.split(data, offsets[1:-1])[: len(texts)]
    histograms = np.array(
        [np.bincount(doc, minlength=256) for doc in doc_bytes]
    ).reshape(-1, 256)
    compressed_sizes = np.array([len(pa.compress(doc, "lz4")) for doc in doc_bytes])
    sizes = np.diff(offsets) + 1
    class_masks = [
        [predicate(bytes([code])) for code in range(256)]
        for predicate in _BYTE_CLASS_PREDICATES
    ]
    return np.column_stack(
        [
            np.log10(sizes) - 3,
            np.log10(sizes / (histograms[:, ord("\n")] + 1)) - 2,
            np.log(sizes / (n_words + 1)) - 2,
            compressed_sizes / (sizes + 32),
            histograms[:, 128:].sum(axis=1) / sizes,
            np.count_nonzero(histograms, axis=1) / 64,
            histograms @ np.transpose(class_masks) / sizes[:, None] * 4,
        ]
    )


def _unpack_feature_matrix(packed: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    if view == "content":
        return unpack(packed, np.uint8)[0].reshape(
            -1, CONTENT_HASH_BUCKETS
        ) / np.float32(255)
    return unpack(packed, np.float32)[0].reshape(
        -1, ORIGIN_HASH_BUCKETS + N_LAYOUT_FEATURES
    )
