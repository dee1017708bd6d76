"""Text quality classifier using NBSVM (naive Bayes SVM, Wang and Manning 2012).

Each text is represented by binary hashed n-gram features, scaled by their log-count ratio between
high- and low-quality texts. A linear hinge-loss model is fitted to these vectors by dual coordinate
descent (Hsieh et al. 2008). Spark counts the n-grams, fits one model per shard of the training set
and averages the weights. Only fixed-length vectors are collected to the driver.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, explode, lit, pmod, xxhash64

from tablewright.llm.tasks import from_list_array, map_groups, map_texts, to_list_array
from tablewright.llm.words import Words, hash_ngrams, hash_strings
from tablewright.runtime.scratch import freeing_scratch, materialize
from tablewright.runtime.sizes import repartition_for_parallelism

MIN_QUALITY_SCORE = 0.3

_FEATURE_BITS = 19
_NUM_FEATURES = 1 << _FEATURE_BITS

# Word shapes collapse each lowercase, uppercase or digit run to one symbol and leave other characters unchanged.
_SHAPE_RULES = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}

_PSEUDO_COUNT = 10
_NGRAMS_PER_SHARD = 2_000_000
_CALIBRATION_SHARE = 5
_MAX_EPOCHS = 30
_GRADIENT_TOLERANCE = 0.05

# Without calibration data, a margin of 1 corresponds to odds of e ** 3.
_PRIOR_SIGMOID = (3.0, 0.0)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Log-count ratios and weights per hashed n-gram, plus the sigmoid that calibrates margins into scores."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    sigmoid: tuple[float, float] = _PRIOR_SIGMOID

    def margin(self, text: Column) -> Column:
        """Return the full text's signed distance from the decision boundary. Positive means high quality."""

        def compute_margins(texts: pa.Array) -> pa.Array:
            features, offsets = ngram_features(texts)
            terms = (
                _scale_features(features, offsets, self.ratios) * self.weights[features]
            )
            return pa.array(
                np.add.reduceat(terms, offsets[:-1], dtype=np.float64) + self.bias
            )

        return map_texts(text, compute_margins, "double")

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string."""
        slope, intercept = self.sigmoid
        return 1 / (1 + exp(-slope * self.margin(text) - intercept))


@freeing_scratch()
def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    most_examples: int = 40_000,
    cost: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from document ``text`` alone, joining on ``doc_id``.

    Labels other than 0 and 1, conflicting labels and null ids are ignored. Examples are
    deduplicated by id. With no examples, every score is 0.5.

    :param most_examples: maximum number of labelled rows to use, sampled by a seeded hash.
        A fifth of them are held out to calibrate the scores.
    :param cost: the SVM C parameter, which weights the hinge loss against the L2 penalty.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where(col("label").isin(0, 1))
    )
    sampled_labels = (
        consistent_labels.withColumn("lot", xxhash64(lit(seed), "doc_id"))
        .orderBy("lot")
        .limit(most_examples)
    )
    labelled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        labelled_docs.groupBy("lot", "label").agg(F.max("text").alias("text"))
    )

    is_holdout = pmod("lot", lit(_CALIBRATION_SHARE)) == 0
    ngrams = map_texts(
        col("text"), lambda texts: to_list_array(*ngram_features(texts)), "array<int>"
    )
    train_df = materialize(
        examples.where(~is_holdout).select("lot", "label", ngrams.alias("features"))
    )
    ratios, ngram_count = _log_count_ratios(train_df)
    weights = _fit_averaged_weights(
        train_df, ratios, max(1, math.ceil(ngram_count / _NGRAMS_PER_SHARD)), cost
    )

    model = QualityModel(ratios, weights[:-1], float(weights[-1]))
    holdout_df = examples.where(is_holdout).select(
        "lot", "label", model.margin(col("text")).alias("margin")
    )
    _, holdout_labels, margins = (
        column.to_numpy() for column in holdout_df.toArrow().sort_by("lot").columns
    )
    return replace(model, sigmoid=fit_sigmoid(margins, holdout_labels))


def score_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Add a quality ``score`` for ``text`` and a ``predicted`` label: 1 if it is at least ``min_score``, else 0."""
    scored_df = repartition_for_parallelism(documents).withColumn(
        "score", model.score(col("text"))
    )
    return scored_df.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, without adding columns."""
    return repartition_for_parallelism(documents).where(
        model.score(col("text")) >= min_score
    )


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed unigrams and bigrams of each text's words and word shapes, with per-text offsets.

    Shapes generalise to out-of-vocabulary words and also flag consecutive repeated words. Each text
    is prefixed with a log-scale length bucket token, so every text has at least one feature.
    """
    words = Words.of(texts)
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    starts = words.offsets[:-1]
    lengths = np.diff(words.offsets)
    length_buckets = np.frexp(lengths)[1].astype(np.uint64)
    word_hashes = np.insert(
        hash_strings(words.vocabulary)[words.codes], starts, length_buckets
    )
    shape_hashes = np.insert(
        ~hash_strings(shapes)[words.codes], starts, ~length_buckets
    )
    text_id_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << np.uint64(_FEATURE_BITS), lengths + 1
    )
    is_same_text = text_id_bits[1:] == text_id_bits[:-1]
    shape_hashes[1:] += is_same_text & (word_hashes[1:] == word_hashes[:-1])

    unused_bits = np.uint64(64 - _FEATURE_BITS)
    key_arrays = []
    for hashes in (word_hashes, shape_hashes):
        key_arrays.append(text_id_bits | hash_ngrams(hashes, 1) >> unused_bits)
        key_arrays.append(
            (text_id_bits[1:] | hash_ngrams(hashes, 2) >> unused_bits)[is_same_text]
        )
    packed_keys = np.sort(np.concatenate(key_arrays)).view(np.int64)
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
    offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return (packed_keys & (_NUM_FEATURES - 1)).astype(np.int32), offsets


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: list[int],
    num_features: int,
    cost: float,
) -> np.ndarray:
    """Fit a hinge-loss linear SVM to sparse ``(features, values)`` rows and return the weights, with the bias last."""
    weights = np.zeros(num_features)
    bias = 0.0
    alphas = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            features, values = rows[i]
            gradient = targets[i] * (float(weights[features] @ values) + bias) - 1
            step = (
                min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost) - alphas[i]
            )
            if step:
                alphas[i] += step
                weights[features] += step * targets[i] * values
                bias += step * targets[i]
                max_gradient = max(max_gradient, abs(step) * hessian_diag[i])
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    return np.append(weights, bias)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, regularised towards the prior to handle small samples."""
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array(_PRIOR_SIGMOID)
    # Using an upper bound on the Hessian prevents overshooting, even if the classes are separable.
    hessian_bound = design_matrix.T @ design_matrix / 4 + np.eye(2)
    params = prior.copy()
    for _ in range(500):
        scores = (1 + np.tanh(design_matrix @ params / 2)) / 2
        params -= np.linalg.solve(
            hessian_bound, design_matrix.T @ (scores - labels) + params - prior
        )
    return float(params[0]), float(params[1])


def _log_count_ratios(train_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return each feature's log-count ratio and the total n-gram count.

    The smoothing pseudo-count is split in proportion to class size, so rare n-grams favour neither class.
    """
    occurrences = train_df.select(explode("features").alias("feature"), "label")
    count_table = (
        occurrences.groupBy("feature")
        .agg(F.sum("label"), F.sum(1 - col("label")))
        .toArrow()
    )
    features, *class_counts = (column.to_numpy() for column in count_table.columns)
    counts = np.zeros((2, _NUM_FEATURES))
    counts[:, features] = class_counts
    totals = counts.sum(axis=1, keepdims=True) + 1
    positive_freqs, negative_freqs = counts / totals + _PSEUDO_COUNT / totals.sum()
    return np.log(positive_freqs / negative_freqs).astype(np.float32), int(counts.sum())


def _fit_averaged_weights(
    train_df: DataFrame, ratios: np.ndarray, num_shards: int, cost: float
) -> np.ndarray:
    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        features, offsets = from_list_array(shard["features"])
        values = _scale_features(features, offsets, ratios)
        rows = [
            (features[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]
        targets = [1 if label else -1 for label in shard["label"].to_pylist()]
        coefs = dual_coordinate_descent(rows, targets, _NUM_FEATURES, cost)
        return pa.table(
            {
                "feature": np.flatnonzero(coefs),
                "weight": coefs[coefs != 0].astype(np.float32),
            }
        )

    sharded_df = train_df.withColumn("shard", pmod(xxhash64("lot"), lit(num_shards)))
    weight_sums = (
        map_groups(sharded_df, ["shard"], fit_shard, "feature long, weight float")
        .groupBy("feature")
        .sum("weight")
    )
    features, totals = (column.to_numpy() for column in weight_sums.toArrow().columns)
    weights = np.zeros(_NUM_FEATURES + 1, np.float32)
    weights[features] = totals / num_shards
    return weights


def _scale_features(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Scale binary features by their ratios, then L2-normalise so long and short texts carry equal weight."""
    values = ratios[features]
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    return values / np.repeat(np.where(norms > 0, norms, 1), np.diff(offsets))
