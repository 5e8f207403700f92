"""Toxicity scoring on deobfuscated text (see ``deobfuscation``).

The classifier is a sparse logistic regression. Spark computes the document frequency of each word and
word stem in toxic and clean examples, and selects the most discriminative as features (``cues``). Feature
weights are constrained to be non-negative, so padding an insult with benign words cannot lower its score.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, log, xxhash64

from gradeloom.llm.batches import apply_text_udf, map_text_slices
from gradeloom.llm.deobfuscation import CharacterModel
from gradeloom.llm.words import (
    SPLIT_ON_PUNCTUATION,
    HashSet,
    TokenizedTexts,
    distinct,
    concat_or_empty,
    pack_leading_bytes,
    mix64,
)
from gradeloom.sources.folders import scratch_tables

MAX_EXAMPLES = 40_000
MAX_FEATURES = 20_000

# Stems are word prefixes of these byte lengths, which lets a feature match inflections unseen in training.
STEM_BYTE_LENGTHS = (4, 5, 6, 7)

# Feature selection thresholds: the minimum number of toxic examples, and the minimum toxic-to-clean frequency ratio.
_MIN_SUPPORT = 2
_MIN_LIFT = 4

_L1_PENALTY = 0.5
_FIT_ITERATIONS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus the sorted feature hashes (``cues``) and their weights."""

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic.

        The score uses the full text and no other column, so ids may be null or duplicated. A null or empty
        text gets the same score as any text with no matching features.
        """

        def create_scorer() -> Callable[[list[bytes]], pa.Array]:
            deobfuscate = self.characters.restorer()
            vocabulary = HashSet.of(self.cues)

            def score_slice(texts: list[bytes]) -> pa.Array:
                rows, columns, values = _build_feature_matrix(
                    deobfuscate(texts), vocabulary
                )
                return pa.array(
                    _sigmoid(
                        self.bias
                        + np.bincount(rows, values * self.weights[columns], len(texts))
                    )
                )

            return score_slice

        return apply_text_udf(create_scorer, "double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit the character model on all documents and train the classifier on the labelled ones.

    Labels with a null id, a null value or no matching document are ignored. An id with multiple labels is
    toxic if any of them is toxic. Examples are deduplicated. With no toxic examples, every text scores below 0.5.

    Args:
        labels: Rows of ``doc_id`` and ``toxic`` (1 or 0).
        max_examples: Maximum number of labelled ids to train on, sampled by hash. This bounds both the
            labels that are broadcast and the feature vectors that are collected to the driver.
        max_features: Maximum number of words and stems to use as features.
    """
    char_model = CharacterModel(docs)
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    with scratch_tables(docs.sparkSession) as stage:
        sample = stage(_sample_by_id_hash(doc_labels, max_examples))
        labelled = (
            docs.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .select("toxic", "text")
            .distinct()
        )
        examples = stage(
            labelled.select("toxic", char_model.restored_text().alias("text"))
        )
        features = _select_features(examples, max_features)
        return ToxicityModel(
            char_model,
            features,
            *_fit_weights(
                _vectorize_examples(examples, features).toArrow(), len(features)
            ),
        )


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column, preserving all rows and other columns. The input may be empty."""
    return docs.withColumn("score", model.score())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(model.score() < threshold)


def _sample_by_id_hash(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows by id hash, pre-filtering so that few rows reach the final task."""
    unit_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        labels.filter(unit_hash * labels.count() < 2 * sample_size + 100)
        .orderBy(unit_hash, "doc_id")
        .limit(sample_size)
    )


def _hash_word_features(words: TokenizedTexts) -> np.ndarray:
    """Return one row per word with its hash and its stem hashes, using 0 where the word is too short for a stem."""
    prefixes = pack_leading_bytes(words.data, words.starts, max(STEM_BYTE_LENGTHS))
    lengths = words.ends - words.starts
    stems = [
        mix64(prefixes & np.uint64((1 << 8 * size) - 1)) * (lengths >= size)
        for size in STEM_BYTE_LENGTHS
    ]
    return np.column_stack([words.hashes(), *stems])


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the features most strongly associated with toxic examples."""

    def count_doc_frequencies(labels: pa.Array, texts: list[bytes]) -> list:
        words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION)
        text_features = [
            distinct(rows.ravel())
            for rows in np.split(_hash_word_features(words), words.bounds[1:-1])
        ]
        features, total_counts = np.unique(
            concat_or_empty(text_features, np.uint64), return_counts=True
        )
        toxic_features = concat_or_empty(
            [
                hashes
                for hashes, is_toxic in zip(text_features, labels.to_pylist())
                if is_toxic
            ],
            np.uint64,
        )
        toxic_counts = np.bincount(
            features.searchsorted(toxic_features), minlength=len(features)
        )
        return [features.view(np.int64), toxic_counts, total_counts - toxic_counts]

    class_counts = dict(examples.groupBy("toxic").count().collect())
    partial_counts = map_text_slices(
        examples,
        col("toxic"),
        count_doc_frequencies,
        "feature long, toxic long, clean long",
    )
    counts = (
        partial_counts.filter("feature != 0")
        .groupBy("feature")
        .sum("toxic", "clean")
        .toDF("feature", "toxic", "clean")
    )
    lift = (col("toxic") / (class_counts.get(True, 0) + 1)) / (
        (col("clean") + 1) / (class_counts.get(False, 0) + 1)
    )
    candidates = counts.filter((col("toxic") >= _MIN_SUPPORT) & (lift >= _MIN_LIFT))
    top_features = candidates.orderBy(
        (col("toxic") * log(lift)).desc(), "feature"
    ).limit(max_features)
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))


def _build_feature_matrix(
    texts: list[bytes], vocabulary: HashSet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text-by-feature matrix of sublinear term frequencies as sorted COO rows, columns and values."""
    words = TokenizedTexts(texts, SPLIT_ON_PUNCTUATION)
    features = _hash_word_features(words)
    match_idx, feature_idx = vocabulary.find(features.ravel())
    cells, counts = np.unique(
        words.text_of(match_idx // features.shape[1]) << 32 | feature_idx,
        return_counts=True,
    )
    return cells >> 32, cells & 0xFFFFFFFF, 1 + np.log(counts)


def _vectorize_examples(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Return each distinct label and sparse feature vector with its count, in an order independent of partitioning."""

    def vectorize_slice(labels: pa.Array, texts: list[bytes]) -> list:
        rows, columns, values = _build_feature_matrix(texts, HashSet.of(features))
        row_splits = rows.searchsorted(np.arange(1, len(texts)))
        return [labels, np.split(columns, row_splits), np.split(values, row_splits)]

    vectors = map_text_slices(
        examples,
        col("toxic"),
        vectorize_slice,
        "toxic boolean, cues array<long>, values array<double>",
    )
    return vectors.groupBy(*vectors.columns).count().orderBy(*vectors.columns)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _fit_weights(examples: pa.Table, n_features: int) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimising L1-penalised log loss with projected sign descent (Rprop)."""
    labels = examples["toxic"].to_numpy().astype(float)
    sample_weights = examples["count"].to_numpy()
    rows = np.repeat(
        np.arange(len(labels)), pc.list_value_length(examples["cues"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("cues", "values")
    )

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        errors = sample_weights * (
            _sigmoid(bias + np.bincount(rows, values * weights[columns], len(labels)))
            - labels
        )
        # A prior of one featureless pseudo-example with label 0.25 keeps the bias finite, and low when data is scarce.
        bias_gradient = errors.sum() + _sigmoid(bias) - 0.25
        return np.append(
            np.bincount(columns, values * errors[rows], n_features) + _L1_PENALTY,
            bias_gradient,
        )

    params = np.zeros(n_features + 1)
    step_sizes = np.full(n_features + 1, 0.05)
    direction = np.zeros(n_features + 1)
    for _ in range(_FIT_ITERATIONS):
        descent_sign = -np.sign(compute_gradient(params[:-1], params[-1]))
        sign_agreement = descent_sign * direction
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1e-6,
            0.25,
        )
        direction = np.where(sign_agreement < 0, 0, descent_sign)
        params += direction * step_sizes
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
