"""Train a classifier that predicts a well's concentration class from location and attributes."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellgrid.operators.samples import classify_samples
from wellgrid.runtime import run_concurrently
from wellgrid.scheme import LITHIUM_SCHEME
from wellgrid.sources.outputs import OutputFolder
from wellgrid.storage import checkpoint

TRAINING_CUTOFF = datetime(2021, 1, 1, tzinfo=UTC)
MODEL_DIR = "model"

_NUMERIC_FEATURES = ("longitude", "latitude", "depth_m", "rainfall_mm")
_CATEGORICAL_FEATURES = ("well_type", "aquifer")
# Lower than any real value, so a tree can isolate missing values with a single split.
_MISSING_SENTINEL = -1e9
_SAMPLES_PER_PARTITION = 100_000
_MIN_PARTITIONS = 8


def train_and_predict(
    output: OutputFolder,
    samples: DataFrame,
    training_cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a random forest on labelled samples before the cutoff and predict the remaining ones.

    Saves the model and reports its holdout accuracy alongside a majority-class baseline. With no
    training samples, both the predictions and the baseline fall back to the lowest class.
    """
    is_training = F.expr("measured_category IS NOT NULL") & (
        F.col("sampled_at") < training_cutoff
    )
    classified = classify_samples(
        samples, "sampled_at", *_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES
    )
    flagged = checkpoint(
        classified.withColumn("is_training", is_training.eqNullSafe(True))
    )
    training = flagged.filter("is_training")
    holdout = flagged.filter("NOT is_training")

    class_counts = dict(training.groupBy("measured_category").count().collect())
    majority_class = max(LITHIUM_SCHEME.classes, key=lambda k: class_counts.get(k, 0))
    actions = []
    if class_counts:
        model = _fit_pipeline(training, sum(class_counts.values()))
        actions.append(
            lambda: model.write().overwrite().save(output.path_of(MODEL_DIR))
        )
        predictions = predict_classes(model, holdout)
    else:
        predictions = holdout.withColumn("predicted_category", F.lit(majority_class))

    accuracy = predictions.selectExpr(
        "count(measured_category) AS held_out_samples",
        "avg(int(predicted_category = measured_category)) AS accuracy",
        f"avg(int({majority_class} = measured_category)) AS commonest_class_accuracy",
    )
    run_concurrently(output.spark, *actions, lambda: output.report(accuracy=accuracy))
    return predictions.select("sample_id", "measured_category", "predicted_category")


def predict_classes(model: PipelineModel, wells: DataFrame) -> DataFrame:
    """Add ``predicted_category``, including for rows with missing or unseen feature values."""
    predictions = model.transform(_with_features(wells))
    return predictions.selectExpr(
        *wells.columns, "int(prediction) AS predicted_category"
    )


def _with_features(wells: DataFrame) -> DataFrame:
    imputed = (
        f"if(abs({n}) < double('inf'), {n}, {_MISSING_SENTINEL}D) AS {n}_filled"
        for n in _NUMERIC_FEATURES
    )
    normalized = (f"lower(trim({n})) AS {n}_tidied" for n in _CATEGORICAL_FEATURES)
    return wells.selectExpr("*", *imputed, *normalized)


def _fit_pipeline(training: DataFrame, sample_count: int) -> PipelineModel:
    # Random forest sampling depends on partitioning, so derive it from the data alone to keep
    # training reproducible.
    num_partitions = max(_MIN_PARTITIONS, sample_count // _SAMPLES_PER_PARTITION)
    partitioned = training.repartition(
        num_partitions, "sample_id"
    ).sortWithinPartitions("sample_id")
    categorical_cols = [f"{n}_tidied" for n in _CATEGORICAL_FEATURES]
    numeric_cols = [f"{n}_filled" for n in _NUMERIC_FEATURES]
    stages = [
        # Feature hashing needs no vocabulary, regardless of how many spelling variants occur.
        FeatureHasher(inputCols=categorical_cols, outputCol="traits", numFeatures=64),
        VectorAssembler(inputCols=[*numeric_cols, "traits"], outputCol="features"),
        RandomForestClassifier(
            labelCol="measured_category",
            numTrees=10,
            maxDepth=8,
            featureSubsetStrategy="0.7",
            seed=0,
        ),
    ]
    return Pipeline(stages=stages).fit(checkpoint(_with_features(partitioned)))
