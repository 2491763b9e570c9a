"""Score document quality with a factorisation machine (Rendle, 2010).

Each feature has a weight and a short vector of latent factors, and the interaction of two features
is the dot product of their vectors. The sum over all pairs equals half of (the square of the sum
minus the sum of the squares), so scoring a document is linear in its number of features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellgrid.llm.corpus import text_or_empty
from wellgrid.llm.quality_features import FEATURE_COUNT, SparseFeatures, featurise
from wellgrid.llm.words import to_list_array, owners, split_batches, segment_sums
from wellgrid.operators.lookup import LookupTable
from wellgrid.runtime import ensure_parallelism
from wellgrid.storage import checkpoint

DEFAULT_THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_rows`` caps the labelled sample collected to the driver."""

    max_rows: int = 20_000
    rank: int = 8
    steps: int = 600
    batch_rows: int = 128
    learning_rate: float = 0.1
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters. ``metadata`` lists the columns used as features in addition to the text."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def logits(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and its sum of scaled factors (reused for the gradient)."""
        factor_sums = segment_sums(
            self.factors[features.indices] * features.values[:, None], features.offsets
        )
        squares = np.square(self.factors).sum(axis=1)[features.indices] * np.square(
            features.values
        )
        unary_terms = segment_sums(
            self.weights[features.indices] * features.values - squares / 2,
            features.offsets,
        )
        return (
            self.bias + unary_terms + np.square(factor_sums).sum(axis=1) / 2,
            factor_sums,
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Train a model to predict the binary ``labels[label_col]`` from ``text`` and ``metadata``.

    Labels are joined on ``doc_id``, and the labelled documents with the smallest id hashes form the
    training sample. Rows with a null id or label are dropped, multiple labels for one id are
    averaged, and duplicate documents count once. With no labelled documents, every score is 0.5.
    """
    targets = (
        labels.select("doc_id", F.col(label_col).cast("double").alias("target"))
        .filter("target BETWEEN 0 AND 1")
        .groupBy("doc_id")
        .agg(F.avg("target").alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_key = F.xxhash64("doc_id", F.lit(training.seed))
    inputs = docs.select("doc_id", text_or_empty(), _hash_metadata(metadata))
    sample = (
        LookupTable(targets.orderBy(sample_key).limit(training.max_rows))
        .join(inputs, ["doc_id"])
        .distinct()
    )

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            indices, values, offsets = featurise(batch["text"], batch["metadata"])
            feature_cols = {
                "indices": to_list_array(indices, offsets),
                "values": to_list_array(values, offsets),
            }
            yield pa.record_batch(
                {"draw": batch["draw"], "target": batch["target"], **feature_cols}
            )

    schema = "draw long, target double, indices array<int>, values array<float>"
    features = sample.withColumn(
        "draw", F.xxhash64(sample_key, "text", "metadata")
    ).mapInArrow(featurise_batches, schema)
    # One id may map to many texts, so apply max_rows to the rows as well as the ids.
    features = checkpoint(features)
    cutoff = (
        features.select("draw")
        .orderBy("draw")
        .limit(training.max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    table = features.filter(F.col("draw") <= F.lit(cutoff)).toArrow()
    return _fit_adagrad(table, tuple(metadata), training)


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = (F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata)
    return F.array(*hashes).cast("array<long>").alias("metadata")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_adagrad(
    table: pa.Table, metadata: tuple[str, ...], training: TrainingConfig
) -> FactorisationMachine:
    """Minimise the L2-regularised log loss with AdaGrad. Parameter column 0 holds the weights."""
    parameters = np.zeros((FEATURE_COUNT, 1 + training.rank), np.float32)
    targets = table["target"].to_numpy()
    sample_order = np.argsort(table["draw"].to_numpy())
    bias = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    model = FactorisationMachine(bias, parameters[:, 0], parameters[:, 1:], metadata)
    if not len(table):
        return model

    indices, values = (table[name].combine_chunks() for name in ("indices", "values"))
    sample = SparseFeatures(
        indices.values.to_numpy(), values.values.to_numpy(), indices.offsets.to_numpy()
    )
    rng = np.random.default_rng(training.seed)
    seen_features = np.flatnonzero(np.bincount(sample.indices))
    model.factors[seen_features] = rng.normal(
        0, 0.05, (len(seen_features), training.rank)
    )
    # Factors use a lower learning rate, as an update affects interactions with all other features.
    learning_rates = training.learning_rate * np.array([1] + [0.3] * training.rank)
    squared_gradients = np.full(parameters.shape, 1e-4)
    for _ in range(training.steps):
        batch_ids = sample_order[rng.integers(len(targets), size=training.batch_rows)]
        batch = sample.take(batch_ids)
        logits, factor_sums = model.logits(batch)
        row_ids = owners(batch.offsets)
        scaled_errors = (
            (_sigmoid(logits) - targets[batch_ids])[row_ids]
            * batch.values
            / len(batch_ids)
        )
        active, inverse = np.unique(batch.indices, return_inverse=True)
        gradient = np.column_stack(
            [
                np.bincount(inverse, scaled_errors * term)
                for term in (1, *factor_sums.T[:, row_ids])
            ]
        )
        gradient[:, 1:] -= (
            np.bincount(inverse, scaled_errors * batch.values)[:, None]
            * model.factors[active]
        )
        gradient += training.penalty * parameters[active]
        squared_gradients[active] += np.square(gradient)
        parameters[active] -= (
            learning_rates * gradient / np.sqrt(squared_gradients[active])
        )
    return model


def quality_score(docs: DataFrame, model: FactorisationMachine) -> Column:
    """Return a column with each row's probability of label 1, given its full text and metadata."""
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.factors)
    )
    bias = model.bias

    @F.arrow_udf("double")
    def predict(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        local_model = FactorisationMachine(bias, *broadcast_params.value)
        for batch in split_batches(
            pa.record_batch(list(pair), ["text", "metadata"]) for pair in columns
        ):
            yield pa.array(_sigmoid(local_model.logits(featurise(*batch.columns))[0]))

    return predict(text_or_empty(), _hash_metadata(model.metadata))


def classify(
    docs: DataFrame, model: FactorisationMachine, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise.

    No rows are dropped. Null text is scored as empty, null metadata is treated as its own category,
    and existing columns with these two names are overwritten.
    """
    scored = ensure_parallelism(docs).withColumn("score", quality_score(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: FactorisationMachine, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows for which :func:`classify` predicts 1, without adding any columns."""
    return ensure_parallelism(docs).filter(quality_score(docs, model) >= threshold)
