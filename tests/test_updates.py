"""Test incremental table updates with late, duplicate and interrupted deliveries."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import NAN, box_ring, create_df, table
from tests.compare import assert_same_rows, get_physical_plan, to_tuples, stages_run
from tests.conftest import configured
from wellgrid.jobs import maintenance
from wellgrid.operators.containment import ZoneIndex
from wellgrid.operators.lookup import LookupTable
from wellgrid.operators.outcomes import reallocate_deaths
from wellgrid.operators.revisions import CELL_CORRECTIONS, MORTALITY_REVISIONS
from wellgrid.runtime import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from wellgrid.sources.snapshots import Snapshot
from wellgrid.sources.tables import SCHEMAS
from wellgrid.streaming import cells, mortality
from wellgrid.streaming.runner import read_parquet_stream


def march_timestamp(day, hour=12):
    return datetime(2024, 3, day, hour, tzinfo=UTC)


def make_cell_row(
    x=1.0,
    code="01001",
    category=1,
    mapped=march_timestamp(1),
    delivered=4,
    well_type="public",
):
    return (
        x,
        1.0,
        well_type,
        code,
        "Alpha",
        category,
        mapped,
        date(2024, 3, delivered),
    )


def stop(*_):
    raise InterruptedError("stopped by the test")


def test_merge_deliveries_is_idempotent_and_recovers_from_failed_commit(
    spark, output, monkeypatch
):
    def merge_and_collect(rows):
        merged_df = maintenance.merge_deliveries(
            output, table(spark, "county_cells", rows)
        )
        summary_df = merged_df.selectExpr(
            "county_code", "avg_category", "day(last_delivery)"
        )
        return sorted(to_tuples(summary_df))

    first = [make_cell_row(), make_cell_row(code="1001.0", category=2)]
    second = [
        make_cell_row(category=3, delivered=11),
        make_cell_row(code="01003", delivered=11),
    ]
    assert merge_and_collect([]) == []
    assert merge_and_collect(first) == [(1001.0, 1.5, 4)]
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Snapshot, "commit", stop)
        merge_and_collect(second)
    assert merge_and_collect(first) == [(1001.0, 1.5, 4)]
    assert (
        merge_and_collect(first + second)
        == merge_and_collect(second)
        == [(1001.0, 2.0, 11), (1003.0, 1.0, 11)]
    )


@pytest.mark.usefixtures("at_both_scales")
@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1, 0)])
def test_late_row_does_not_overwrite_newer_row(spark, output, order):
    latest_row = make_cell_row(category=2, mapped=march_timestamp(9), delivered=11)
    other_location_row = make_cell_row(x=0.0, mapped=None)
    deliveries = [
        [
            make_cell_row(),
            make_cell_row(x=-0.0, mapped=None, category=None),
            make_cell_row(x=NAN),
            make_cell_row(well_type=None),
        ],
        [
            latest_row,
            make_cell_row(category=1, mapped=march_timestamp(9), delivered=11),
            other_location_row,
        ],
        [
            make_cell_row(category=4, mapped=march_timestamp(2), delivered=18),
            make_cell_row(well_type="public "),
        ],
    ]
    for index in order:
        delivery_df = table(spark, "county_cells", deliveries[index])
        current_df = maintenance.upsert(output, delivery_df, CELL_CORRECTIONS).read()
    assert_same_rows(
        current_df, [latest_row, other_location_row, make_cell_row(well_type="public ")]
    )
    assert Snapshot.latest(output).read(maintenance.QUARANTINE).count() == 2


@pytest.mark.usefixtures("at_both_scales")
def test_small_upsert_does_not_rewrite_base_files(spark, output):
    def upsert_and_read(rows):
        updates_df = table(spark, "county_cells", rows)
        return maintenance.upsert(output, updates_df, CELL_CORRECTIONS).read()

    base_rows = [
        make_cell_row(x=float(x), mapped=march_timestamp(5)) for x in range(50)
    ]
    base_files = upsert_and_read(base_rows).inputFiles()
    updated_row = make_cell_row(x=0.0, category=3, mapped=march_timestamp(9))
    inserted_row = make_cell_row(x=99.0)
    upsert_and_read(
        [
            make_cell_row(x=0.0, category=2, mapped=march_timestamp(7)),
            make_cell_row(x=1.0, mapped=march_timestamp(2)),
        ]
    )
    current_df = upsert_and_read([updated_row, inserted_row])
    assert_same_rows(current_df, [updated_row, inserted_row, *base_rows[1:]])
    assert set(base_files) < set(current_df.inputFiles())


def test_backfill_keeps_entire_latest_row_and_quarantines_invalid_codes(spark, output):
    latest_row = ("ad", "A", 1001.0, None, None, "Suppressed", march_timestamp(2))
    rows = [
        latest_row,
        ("ad", "A", 1001.0, 9, 90, "9", march_timestamp(1)),
        ("ad", "A", 1001.0, 99, 9, "9"),
    ]
    rows += [("ad", "A", code) for code in (None, NAN, 0.0, -1.0)]
    history_df = table(spark, "mortality", rows)
    current_df = maintenance.backfill(
        output, history_df, MORTALITY_REVISIONS, "released_at"
    )
    assert_same_rows(current_df, [latest_row])
    assert Snapshot.latest(output).read(maintenance.QUARANTINE).count() == 4


def test_reallocating_many_outcomes_uses_one_shuffle_and_bounded_partitions(spark):
    outcomes = [f"cause_{n}" for n in range(200)]
    codes = [float(code) for code in range(1, 6)]
    releases = [
        (outcome, "A", code, 4 * day, 400, "1", march_timestamp(day))
        for day in (1, 2)
        for code in codes
        for outcome in outcomes
    ]
    crosswalk_rows = [(code, geoid, 1) for code in codes[1:] for geoid in "abcd"]
    crosswalk_df = create_df(
        spark, "old_code double, new_geoid string, cells long", crosswalk_rows
    )
    with configured(spark, {ROWS_PER_TASK_KEY: "100"}):
        reallocated_df = reallocate_deaths(
            table(spark, "mortality", releases), crosswalk_df
        )
        assert get_physical_plan(reallocated_df).count("Exchange hashpartitioning") == 1
        assert reallocated_df.rdd.glom().map(len).max() <= 100
    source_counts = [(None, 1), *((geoid, 4) for geoid in "abcd")]
    assert_same_rows(
        reallocated_df,
        [(o, *s, 8.0, 400.0, 2000.0) for o in outcomes for s in source_counts],
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends one Parquet file to the source directory and returns its stream."""

    def append_and_read_stream(table_name, rows):
        source_dir = str(tmp_path / "arrivals")
        table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            source_dir
        )
        return read_parquet_stream(
            spark, source_dir, SCHEMAS[table_name], files_per_batch=1
        )

    return append_and_read_stream


@pytest.mark.parametrize("committed", [False, True])
def test_profile_stream_recovers_from_crash(output, deliver, monkeypatch, committed):
    def run_stream(rows):
        cells.start_profile_stream(
            deliver("county_cells", rows), output
        ).awaitTermination()

    def crash_on_commit(snapshot, applied, commit=Snapshot.commit):
        if committed:
            commit(snapshot, applied)
        stop()

    run_stream(
        [
            make_cell_row(),
            make_cell_row(),
            make_cell_row(x=NAN, mapped=None),
            make_cell_row(x=0.0),
        ]
    )
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(Snapshot, "commit", crash_on_commit)
        run_stream(
            [
                make_cell_row(delivered=11),
                make_cell_row(category=2, delivered=11),
                make_cell_row(x=-0.0),
            ]
        )
    run_stream(
        [
            make_cell_row(category=2, delivered=25),
            make_cell_row(x=-NAN, mapped=None),
            make_cell_row(code="1001", category=3),
        ]
    )
    profile_df = Snapshot.latest(output).read(cells.PROFILE)
    assert to_tuples(profile_df) == [(1001.0, "Alpha", 5, 0, 5, 3, 1, 1, 0, 1)]


@pytest.mark.usefixtures("at_both_scales")
def test_streamed_cells_are_assigned_exactly_once(spark, output, deliver):
    square_county = ("01001", "A", [box_ring(0, 0, 2, 2)], "EPSG:4326")
    index = ZoneIndex(table(spark, "counties", [square_county]), tile_size=1)
    for rows in ([(1.0, 1.0, "public", 1)] * 2, [(NAN, 1.0, None, 2)], []):
        cells.start_county_assignment_stream(
            deliver("grid_cells", rows), index, output
        ).awaitTermination()
    expected = [(1.0, 1.0, "public", "01001", "A", 1)] * 2 + [
        (None, 1.0, None, "", None, 2)
    ]
    assert_same_rows(cells.read_assigned_cells(output), expected)


def test_late_rows_update_match_rate_by_utc_event_date(spark, output, deliver):
    on_time_rows = [
        make_cell_row(mapped=march_timestamp(1, hour=23), delivered=8),
        make_cell_row(mapped=march_timestamp(20), delivered=25),
    ]
    late_rows = [
        make_cell_row(code="NA", mapped=march_timestamp(1, hour=0), delivered=9),
        make_cell_row(mapped=None),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        for rows in (on_time_rows, late_rows):
            cells.start_match_rate_stream(
                deliver("county_cells", rows), output
            ).awaitTermination()
    expected = [(date(2024, 3, 1), 2, 1, 1, 0.5), (date(2024, 3, 20), 1, 0, 0, 0.0)]
    assert_same_rows(Snapshot.latest(output).read(cells.DAYS), expected)


def test_revision_can_retract_case_from_streaming_regression(spark, output, deliver):
    classes = [(1.0, 1), (2.0, 2), (3.0, 3)]
    county_lookup = LookupTable(
        create_df(spark, "county_code double, dominant_category int", classes)
    )

    def run_and_read_slopes(rows):
        mortality.start_regression_stream(
            deliver("mortality", rows), county_lookup, output
        ).awaitTermination()
        return (
            Snapshot.latest(output)
            .read(mortality.MODELS_TABLE)
            .select("outcome", "n", "slope")
        )

    initial_rows = [
        ("ad", "A", code, 1, 10, rate, march_timestamp(2))
        for (code, _), rate in zip(classes, "129")
    ]
    assert_same_rows(
        run_and_read_slopes([*initial_rows, ("rare",)]),
        [("ad", 3, 4.0), ("rare", 0, None)],
    )
    revisions = [
        ("ad", "A", 3.0, None, 10, "Suppressed", march_timestamp(3)),
        ("ad", "A", 1.0, 9, 9, "9"),
    ]
    assert_same_rows(
        run_and_read_slopes(revisions), [("ad", 2, 1.0), ("rare", 0, None)]
    )


def test_streaming_regression_includes_county_code_zero(spark, output, deliver):
    classes = [(0.0, 1), (1.0, 2), (2.0, 3)]
    county_lookup = LookupTable(
        create_df(spark, "county_code double, dominant_category int", classes)
    )
    rows = [("ad", "A", code, 1, 10, rate) for (code, _), rate in zip(classes, "812")]
    mortality.start_regression_stream(
        deliver("mortality", rows), county_lookup, output
    ).awaitTermination()
    assert_same_rows(
        Snapshot.latest(output).read(mortality.MODELS_TABLE).select("n", "slope"),
        [(3, -3.0)],
    )


def test_duplicate_lookup_prunes_history_when_batch_has_old_row(spark, output, deliver):
    history_rows = [
        make_cell_row(x=float(x), mapped=march_timestamp(1 + x % 20))
        for x in range(400)
    ]
    cells.start_profile_stream(
        deliver("county_cells", history_rows), output
    ).awaitTermination()
    seen_df = Snapshot.latest(output).read(cells.SEEN)
    candidates_df = cells.find_duplicate_candidates(
        seen_df, seen_df.filter("longitude IN (0, 19)")
    )
    assert sorted(to_tuples(candidates_df.select("longitude"))) == [(0.0,), (19.0,)]
    assert "hashpartitioning" not in get_physical_plan(candidates_df)
    assert "PartitionFilters: [day" in get_physical_plan(candidates_df)


def test_large_batch_is_deduplicated_against_history_in_small_tasks(
    spark, output, deliver
):
    def run_stream(rows):
        cells.start_profile_stream(
            deliver("county_cells", rows), output
        ).awaitTermination()

    edge_case_rows = [
        make_cell_row(x=NAN, mapped=None),
        make_cell_row(x=None),
        make_cell_row(x=-0.0),
    ]
    run_stream([make_cell_row(x=float(x)) for x in range(1000)] + edge_case_rows)
    large_input_conf = {BROADCAST_BYTES_KEY: "0", ROWS_PER_TASK_KEY: "100"}
    with configured(spark, large_input_conf), stages_run(spark) as stages:
        run_stream(
            [make_cell_row(x=float(x), delivered=11) for x in range(500, 1500)]
            + edge_case_rows * 200
        )
        seen_df = Snapshot.latest(output).read(cells.SEEN)
        assert "Exchange" not in get_physical_plan(
            cells.find_duplicate_candidates(seen_df, seen_df)
        )
    assert (
        max(stage.numCompleteTasks() for stage in stages if stage.shuffleReadRecords())
        >= 20
    )
    profile_df = Snapshot.latest(output).read(cells.PROFILE)
    assert to_tuples(profile_df) == [(1001.0, "Alpha", 1502, 0, 1502, 1502, 0, 0, 0, 1)]


def test_commit_marker_size_does_not_grow_with_history(spark, output):
    for batch_id in range(6):
        snapshot = Snapshot.latest(output)
        snapshot.append("numbers", spark.range(batch_id, batch_id + 1))
        snapshot.commit([f"batch {batch_id}"])
    assert (
        len({Path(output.path_of("commits", str(n))).stat().st_size for n in (1, 6)})
        == 1
    )
    assert snapshot.includes("batch 0") and not snapshot.includes("batch 6")
    assert snapshot.read("numbers").count() == 6
    assert Snapshot.as_of(output, 2).read("numbers").count() == 2
