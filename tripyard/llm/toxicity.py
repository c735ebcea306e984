"""Toxicity by a chain of classifiers (Read et al., "Classifier chains", 2011).

Each category has a logistic model over words and word stems, which also sees the probabilities of
the categories before it. In training those probabilities are predicted out of fold, so a later
model learns how far an earlier one can be trusted on texts that it has never seen.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.arrays import (
    HashSet,
    counts_to_offsets,
    run_start_mask,
    to_list_array,
    parent_indices,
    pieces,
    concat_ranges,
    whole,
)
from tripyard.llm.frames import AliasedInput, spread
from tripyard.llm.linear import (
    LogisticModel,
    Sparse,
    fit_logistic,
    sample_labelled_rows,
    sigmoid,
)
from tripyard.llm.words import NORMALISED, TokenizedTexts
from tripyard.operators.relational import first_per_key
from tripyard.scratch import materialize

STEM_BYTES = (4, 5, 6, 7)

# A term that makes up one in this many words of a text has half of its full effect.
HALF_SATURATION_WORDS = 200

# A long text is also judged in passages of about this many words, so that it cannot dilute abuse.
PASSAGE_WORDS = 500

# A term is used if it multiplies a category's odds by more than this, by so many standard errors.
MIN_ODDS_RATIO = 2
MIN_Z_SCORE = 2.0
REG_PARAM = 1.0

# English words that tell the kind of abuse in a text which is already known to be toxic.
ABUSE_SUBTYPE_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "vile",
        "worthless",
    ),
}
OTHER_ABUSE = "other_abuse"


class ClassifierChain(NamedTuple):
    """Fitted models in order: each weighs the `terms` (sorted hashes), then earlier categories."""

    categories: tuple[str, ...]
    terms: np.ndarray
    models: tuple[LogisticModel, ...]

    def predict(self, features: Sparse) -> np.ndarray:
        """One column of probabilities for each category."""
        chances = np.empty((features.shape[0], 0))
        for model in self.models:
            chances = np.column_stack(
                [chances, sigmoid(model.log_odds(features.beside(chances)))]
            )
        return chances


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    *,
    kinds: Mapping[str, Sequence[str]] | None = None,
    folds: int = 5,
    max_training_rows: int = 20_000,
    max_terms: int = 8_192,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Fit a chain for the 0/1 columns `categories` of `labels`, in that order.

    Labels often say only whether a text is toxic. `kinds` then divides the positives of the last
    category by the words they use, those with none of the words being `other_abuse`, and these
    categories lead the chain. The word lists shape the labels only; all terms are learned.

    At most `max_training_rows` labelled texts and `max_terms` terms are used. Rows with a null id,
    text or label teach nothing, and copies of a text count once. Without any labelled text the
    chain gives even odds, which `score_toxicity` does not flag.
    """
    if folds < 2 or not categories:
        raise ValueError("A chain needs a category and at least two folds")
    given = AliasedInput(docs)
    sample = sample_labelled_rows(
        given.rows,
        given[id_column],
        labels,
        id_column,
        categories,
        max_training_rows,
        seed,
    )
    sample = sample.select(
        "labelled_id", "labels", given[text_column].cast("string").alias("text")
    )
    sample = first_per_key(sample.filter("text IS NOT NULL"), ["labelled_id"], ["text"])
    sample = first_per_key(sample, ["text"], [F.desc("labels")])
    if kinds:
        categories = (*kinds, OTHER_ABUSE, *categories)
        sample = sample.withColumn(
            "labels", _add_subtype_labels(F.col("labels"), F.col("text"), kinds)
        )
    sample = materialize(
        sample.select("text", "labels", spread(folds, "text").alias("fold"))
    )

    rates = sample.agg(
        *(F.avg(F.col("labels")[k]) for k in range(len(categories)))
    ).first()
    rates = [rate or 0.0 for rate in rates]
    terms = _select_informative_terms(sample, rates, max_terms)
    table = sample.select(
        "labels", "fold", _extract_features(F.col("text"), terms)
    ).toArrow()
    labelled, fold, cells = map(whole, table.columns)
    columns, values = (field.to_numpy() for field in cells.flatten().flatten())
    rows = parent_indices(cells.value_lengths().to_numpy()).astype(np.int32)
    features = Sparse(rows, columns, values, (len(table), len(terms)))
    targets = labelled.flatten().to_numpy().reshape(len(table), len(categories))
    models, _ = fit_chain(features, targets, fold.to_numpy(), rates)
    return ClassifierChain(tuple(categories), terms, models)


def fit_chain(
    features: Sparse, targets: np.ndarray, fold: np.ndarray, rates: Sequence[float]
) -> tuple[tuple[LogisticModel, ...], np.ndarray]:
    """A model for each column of `targets`, and the out-of-fold probabilities they were fed."""
    models, earlier = [], np.empty((len(targets), 0))
    for target, rate in zip(targets.T, rates):
        unseen = np.empty(len(target))
        inputs = features.beside(earlier)
        for held_out in (fold == number for number in np.unique(fold)):
            model = _fit_category_model(features, inputs, target, rate, ~held_out)
            unseen[held_out] = sigmoid(model.log_odds(inputs))[held_out]
        models.append(
            _fit_category_model(
                features, inputs, target, rate, np.ones(len(target), bool)
            )
        )
        earlier = np.column_stack([earlier, unseen])
    return tuple(models), earlier


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    threshold: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add `p_<category>` for each category, and `is_toxic`: any of them is above `threshold`.

    A probability is the highest of the whole text's and its passages'. Each row is judged on its
    own, without a shuffle. A null or wordless text has probability 0 throughout.
    """
    names = [f"p_{category}" for category in chain.categories]

    @F.arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        terms = HashSet(chain.terms)
        for texts in batches:
            chances = [
                _predict_probabilities(
                    TokenizedTexts(texts[at], NORMALISED), chain, terms
                )
                for at in pieces(texts)
            ]
            yield to_list_array(
                np.concatenate(chances).ravel(), np.arange(len(texts) + 1) * len(names)
            )

    given = AliasedInput(docs)
    scored = given.rows.withColumn(
        "chances", predict(given[text_column].cast("string"))
    )
    chances = {name: F.col("chances")[place] for place, name in enumerate(names)}
    return given.restore(scored, **chances, is_toxic=F.array_max("chances") > threshold)


def filter_toxic_docs(
    docs: DataFrame,
    chain: ClassifierChain,
    threshold: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """The rows that `score_toxicity` does not flag, unchanged."""
    given = AliasedInput(docs)
    scored = score_toxicity(
        given.rows.withColumn("text", given[text_column]), chain, threshold
    )
    return given.restore(scored.filter("NOT is_toxic"))


def _add_subtype_labels(
    labels: Column, text: Column, kinds: Mapping[str, Sequence[str]]
) -> Column:
    is_positive = F.element_at(labels, -1) == 1
    patterns = (
        rf"(?iU)\b({'|'.join(map(re.escape, cues))})\b" for cues in kinds.values()
    )
    uses = [is_positive & text.rlike(pattern) for pattern in patterns]
    flags = F.array(*uses, is_positive & ~F.array_max(F.array(*uses)))
    return F.concat(flags.cast("array<int>"), labels)


def _log_odds_z_score(texts, positives, rate: float):
    """By how many standard errors a term raises the odds enough. Takes columns or arrays."""
    bar = MIN_ODDS_RATIO * rate / (1 + (MIN_ODDS_RATIO - 1) * rate)
    return (positives - texts * bar) / (texts * (bar * (1 - bar)) + 1) ** 0.5


def _select_informative_terms(
    sample: DataFrame, rates: Sequence[float], max_terms: int
) -> np.ndarray:
    """The terms that speak for some category, in the whole sample or with any one fold left out.

    Each model then picks among them by its own training rows, so that a held-out label has no say
    in the terms that predict it.
    """

    @F.arrow_udf("array<bigint>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_distinct_terms(texts[piece]) for piece in pieces(texts)]
        )

    positives = [f"positives{place}" for place in range(len(rates))]
    sums = (
        F.sum(F.col("labels")[place]).alias(name)
        for place, name in enumerate(positives)
    )
    counts = sample.select(
        "labels", "fold", F.explode(distinct_terms("text")).alias("term")
    )
    counts = counts.groupBy("term", "fold").agg(F.count("*").alias("texts"), *sums)

    def total(name: str, left_out: int) -> Column:
        return F.sum(name).over(Window.partitionBy("term")) - left_out * F.col(name)

    evidence = [
        _log_odds_z_score(total("texts", left_out), total(name, left_out), rate)
        for name, rate in zip(positives, rates)
        for left_out in (0, 1)
    ]
    best = (
        counts.select("term", F.greatest(*evidence).alias("evidence"))
        .filter(F.col("evidence") >= MIN_Z_SCORE)
        .groupBy("term")
        .agg(F.max("evidence").alias("evidence"))
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.sort(
        np.array([row.term for row in best.collect()], np.int64).view(np.uint64)
    )


def _fit_category_model(
    features: Sparse, inputs: Sparse, target: np.ndarray, rate: float, used: np.ndarray
) -> LogisticModel:
    """One model on the `used` rows. A term's weight is freer the more one-sided the term is."""
    texts = np.bincount(features.columns, used[features.rows], features.shape[1])
    positives = np.bincount(
        features.columns, (used & (target > 0))[features.rows], len(texts)
    )
    odds_ratio = (
        (positives + rate) * (1.001 - rate) / ((texts - positives + 1) * (rate + 0.001))
    )
    telling = _log_odds_z_score(texts, positives, rate) >= MIN_Z_SCORE
    scale = np.ones(inputs.shape[1])
    scale[: features.shape[1]] = telling * np.log(odds_ratio.clip(min=1))
    model = fit_logistic(inputs.scaled(scale), target, REG_PARAM, used)
    return LogisticModel(model.weights * scale, model.bias)


def _iter_term_hashes(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and hashes: of the whole words, then of their stems of each length."""
    yield np.arange(len(words)), words.hashes()
    for size in STEM_BYTES:
        longer = np.flatnonzero(words.lengths > size)
        yield longer, words.hash_bytes(words.starts[longer], np.full(len(longer), size))


def _distinct_terms(texts: pa.Array) -> pa.ListArray:
    words = TokenizedTexts(texts, NORMALISED)
    places, hashes = map(np.concatenate, zip(*_iter_term_hashes(words)))
    known, term = np.unique(hashes, return_inverse=True)
    cells = np.sort(parent_indices(words.counts)[places] * len(known) + term)
    text, term = np.divmod(cells[run_start_mask(cells)], max(len(known), 1))
    return to_list_array(
        known[term].view(np.int64), np.searchsorted(text, np.arange(len(texts) + 1))
    )


def _match_vocabulary(
    words: TokenizedTexts, terms: HashSet
) -> tuple[np.ndarray, np.ndarray]:
    """The word number and the term number of every occurrence of a known term."""
    occurrences = []
    for places, hashes in _iter_term_hashes(words):
        found, slots = terms.find(hashes)
        occurrences.append((places[found], slots))
    return tuple(map(np.concatenate, zip(*occurrences)))


def _build_feature_matrix(
    places: np.ndarray, terms: np.ndarray, lengths: np.ndarray, n_terms: int
) -> Sparse:
    """For each stretch of words and each term, a value that rises towards 1 with its density."""
    stretch = np.searchsorted(np.cumsum(lengths), places, side="right")
    cells, counts = np.unique(stretch * n_terms + terms, return_counts=True)
    stretch, term = np.divmod(cells, max(n_terms, 1))
    values = counts / (counts + lengths[stretch] / HALF_SATURATION_WORDS)
    return Sparse(stretch, term, values, (len(lengths), n_terms))


def _predict_probabilities(
    words: TokenizedTexts, chain: ClassifierChain, terms: HashSet
) -> np.ndarray:
    """The highest probabilities among each text and its passages, which are of even length."""
    n_passages = np.maximum(words.counts // PASSAGE_WORDS, 1)
    text = parent_indices(n_passages)
    passage_lengths = (words.counts[text] + concat_ranges(0, n_passages)) // n_passages[
        text
    ]
    found = _match_vocabulary(words, terms)
    of_texts, of_passages = (
        chain.predict(_build_feature_matrix(*found, lengths, len(chain.terms)))
        for lengths in (words.counts, passage_lengths)
    )
    worst = np.maximum.reduceat(of_passages, counts_to_offsets(n_passages)[:-1])
    return np.maximum(of_texts, worst) * (words.counts > 0)[:, None]


def _extract_features(text: Column, terms: np.ndarray) -> Column:
    @F.arrow_udf("array<struct<term: int, value: float>>")
    def feature_lists(texts: pa.Array) -> pa.Array:
        known, found = HashSet(terms), []
        for piece in pieces(texts):
            words = TokenizedTexts(texts[piece], NORMALISED)
            matrix = _build_feature_matrix(
                *_match_vocabulary(words, known), words.counts, len(terms)
            )
            fields = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
            bounds = np.searchsorted(matrix.rows, np.arange(matrix.shape[0] + 1))
            found.append(
                to_list_array(
                    pa.StructArray.from_arrays(fields, ["term", "value"]), bounds
                )
            )
        return pa.concat_arrays(found)

    return feature_lists(text)
