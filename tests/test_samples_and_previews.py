import math
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import INF, NAN, table
from tests.compare import assert_same_rows, to_tuples, run_sql
from tests.conftest import configured
from wellgrid.jobs import class_model
from wellgrid.operators.assignment import sample_rows
from wellgrid.plans import assignment, wells
from wellgrid.plans.shared_sql import with_geoid
from wellgrid.plans.wells_sql import CLASSIFY_CONCENTRATIONS
from wellgrid.sources.tables import load


def test_class_model_beats_majority_baseline_without_label_leakage(
    spark, data_dir, output
):
    _, samples = run_sql(
        data_dir,
        f"""SELECT DISTINCT lithium_category IS NOT NULL
                   AND coalesce(sampled_at < '2021-01-01 00:00:00+00', false), classes.*
            FROM ({CLASSIFY_CONCENTRATIONS}) classes JOIN well_samples USING (sample_id)""",
    )
    by_training_flag = brute_force.group_by_first_column(samples)
    majority_class = Counter(
        category for _, category in by_training_flag[True]
    ).most_common(1)[0][0]
    predictions = to_tuples(wells.well_class_model(spark, data_dir))
    assert_same_rows([row[:2] for row in predictions], by_training_flag[False])
    assert {row[2] for row in predictions} <= {1, 2, 3, 4}
    gains = [
        (predicted == label) - (majority_class == label)
        for _, label, predicted in predictions
        if label
    ]
    assert sum(gains) / len(gains) >= 0.15

    is_holdout = F.col("sampled_at") >= class_model.TRAINING_CUTOFF
    masked_df = load(spark, data_dir, "well_samples").repartition(3)
    masked_df = masked_df.withColumn(
        "lithium_ug_l", F.when(~is_holdout, F.col("lithium_ug_l"))
    )
    rerun_df = class_model.train_and_predict(output, masked_df).drop(
        "measured_category"
    )
    assert_same_rows(
        rerun_df, [(sample_id, predicted) for sample_id, _, predicted in predictions]
    )

    edge_cases_df = table(
        spark, "well_samples", [(1, 1), (2, 2, "new", NAN, INF, -1.0, "lava", NAN)]
    )
    saved_model = PipelineModel.load(output.path_of(class_model.MODEL_DIR))
    predictions_df = class_model.predict_classes(saved_model, edge_cases_df)
    assert predictions_df.filter("predicted_category BETWEEN 1 AND 4").count() == 2


def test_predicts_lowest_class_without_training_samples(spark, output):
    samples_df = table(spark, "well_samples", [(1, 1, *[None] * 7, 50.0)])
    assert to_tuples(class_model.train_and_predict(output, samples_df)) == [(1, 4, 1)]
    assert to_tuples(output.read_report("accuracy")) == [(1, 0.0, 0.0)]


def test_duplicates_are_sampled_independently_regardless_of_order_and_file_layout(
    spark, tmp_path
):
    input_df = spark.range(0, 50_000, 1, 1).selectExpr("if(id < 25000, 0, id) AS value")
    input_df.write.parquet(str(tmp_path / "one"))
    input_df.orderBy("value", ascending=False).repartition(7).write.parquet(
        str(tmp_path / "many")
    )

    def get_sampled_counts(dir_name):
        sampled_df = sample_rows(spark.read.parquet(str(tmp_path / dir_name)), 0.1)
        return dict(to_tuples(sampled_df.groupBy("value").sum("copies")))

    baseline = get_sampled_counts("one")
    assert baseline[0] == pytest.approx(2500, abs=250) and len(
        baseline
    ) == pytest.approx(2500, abs=250)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        assert get_sampled_counts("many") == baseline


def test_duplicates_across_files_are_sampled_independently(spark, tmp_path):
    duplicates_df = spark.range(0, 120, 1, 4).selectExpr("0 AS value")
    duplicates_df.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "rows"))
    assert (
        0
        < sample_rows(spark.read.parquet(str(tmp_path / "rows")), 0.5).first().copies
        < 120
    )


def test_sampled_class_shares_are_within_tolerance(spark, data_dir):
    _, matched_cells = run_sql(
        data_dir,
        f"SELECT geoid, lithium_category FROM {with_geoid('grid_cells')} WHERE geoid IS NOT NULL",
    )
    cells_by_geoid = brute_force.group_by_first_column(matched_cells)
    estimates = {
        row[0]: row[1:]
        for row in to_tuples(assignment.sampled_class_shares(spark, data_dir))
    }
    assert estimates.keys() <= cells_by_geoid.keys()
    for geoid, cells in cells_by_geoid.items():
        sample_size, *shares = estimates.get(geoid, [0])
        assert abs(sample_size - len(cells) / 10) <= 2 * math.sqrt(len(cells)) + 5
        for category, share in enumerate(shares, 1):
            assert abs(share - cells.count([category]) / len(cells)) <= 3 / math.sqrt(
                sample_size
            )
    total_sampled = sum(sample_size for sample_size, *_ in estimates.values())
    assert abs(total_sampled - len(matched_cells) / 10) <= 2 * math.sqrt(
        len(matched_cells)
    )
