"""Tests that streaming results match batch results across micro-batches, failures and replays."""

from collections import Counter, defaultdict

import pytest

from gradeloom.jobs.store import GradeStore
from gradeloom.plans import courses, equivalent_sql, streams
from gradeloom.sources.records import Records
from gradeloom.streaming import alerts, grades, runner, summaries
from tests.building import add_file, generate_edge_case_records, write_records
from tests.comparing import assert_rows

RECORDS = generate_edge_case_records(seed=11)

# Each streaming plan, its source table, and a sink table that it writes in every micro-batch.
STREAMS = [
    ("stream_course_summary", "grades", "/streamed_course_totals/"),
    ("stream_student_summary", "grades", "/streamed_student_totals/"),
    ("stream_daily_entry_volume", "grade_submissions", "/daily_entry_volume/"),
    ("stream_absence_alerts", "grade_submissions", "/absence_alerts/"),
    ("stream_grade_corrections", "grade_updates", "/corrections/"),
]


def split_into_deliveries(source_table: str) -> list[list[tuple]]:
    """Split a source table's rows into three batches, out of ID order and with duplicates across batches."""
    return [RECORDS[source_table][start::3] for start in range(3)]


@pytest.fixture
def run_with_a_stop(spark, tmp_path, out_dir, stopped_at):
    """Return a function that runs a plan after each input file. The second run fails after writing, forcing a replay."""

    def run(plan, source_table: str, sink_path: str):
        first_batch, second_batch, third_batch = split_into_deliveries(source_table)
        folder = write_records(tmp_path, **RECORDS | {source_table: first_batch})
        plan(spark, folder, out_dir=out_dir)
        add_file(folder, source_table, second_batch)
        with stopped_at(sink_path, finished=True):
            plan(spark, folder, out_dir=out_dir)
        add_file(folder, source_table, third_batch)
        return plan(spark, folder, out_dir=out_dir)

    return run


def test_streaming_grade_entry_matches_sequential_processing_in_arrival_order(
    spark, run_with_a_stop, out_dir
):
    enrolled_keys = {row[1:3] for row in RECORDS["enrollments"] if None not in row[1:3]}
    graded_keys = {row[1:3] for row in RECORDS["grades"]}
    submissions = [
        row
        for batch in split_into_deliveries("grade_submissions")
        for row in sorted(batch, key=lambda row: row[0])
    ]
    counts, accepted_ids = defaultdict(Counter), {}
    for submission_id, _, student_id, course_id, *marks in dict.fromkeys(
        row[:6] for row in submissions
    ):
        key = (student_id, course_id)
        if any(mark is not None and not 0 <= mark <= 100 for mark in marks):
            counts[key][50001] += 1
        elif key not in enrolled_keys:
            counts[key][50002] += 1
        elif key in graded_keys or key in accepted_ids:
            counts[key][50003] += 1
        else:
            counts[key][None] += 1
            accepted_ids[key] = submission_id
    expected = [
        (
            *key,
            *(outcomes[code] for code in (None, 50001, 50002, 50003)),
            accepted_ids.get(key),
        )
        for key, outcomes in counts.items()
    ]

    assert_rows(
        run_with_a_stop(
            streams.stream_grade_entry, "grade_submissions", "/live_grades/"
        ),
        expected,
    )
    grades_df = GradeStore(spark, out_dir).grades.read()
    assert (
        grades_df.count()
        == grades_df.select("grade_id").distinct().count()
        == len(RECORDS["grades"]) + len(accepted_ids)
    )


def test_summary_table_is_readable_and_compacted_while_stream_runs(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(summaries, "COMPACT_BEYOND", 1)
    folder = write_records(tmp_path, grades=[(1, 1, 1, 50, 50), (2, 1, 2, 50, 50)])
    totals = summaries.course_totals_table(spark, out_dir)
    query = summaries.start_course_totals(
        Records(spark, folder).stream("grades"), out_dir, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows(totals.read().select("course_id", "grade_count"), [(1, 1), (2, 1)])
        add_file(folder, "grades", [(3, 1, 2, 50, 50)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(totals.read().select("course_id", "grade_count"), [(1, 1), (2, 2)])
    assert totals.commits()[-1].kind == "replace"
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_STORE_SETTINGS)


def test_streams_pick_up_enrollments_and_attendance_added_after_start(
    spark, tmp_path, out_dir
):
    db = Records(spark, write_records(tmp_path))
    store = GradeStore(spark, out_dir).import_once(db.grades)
    submissions_stream = db.stream("grade_submissions")
    queries = [
        grades.start_grade_entry(
            submissions_stream,
            lambda: db.delivered("enrollments"),
            store,
            "100 milliseconds",
        ),
        alerts.start_absence_alerts(
            submissions_stream,
            lambda: db.delivered("attendance"),
            out_dir,
            "100 milliseconds",
        ),
    ]
    try:
        add_file(db.folder, "enrollments", [(1, 1, 2)])
        add_file(db.folder, "attendance", [(1, 2, 10, 5)])
        add_file(db.folder, "grade_submissions", [(1, None, 1, 2, 60, 60)])
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for sink_table in (store.grades, alerts.alerts_table(spark, out_dir)):
        assert_rows(sink_table.read().select("student_id", "course_id"), [(1, 2)])


def test_entry_and_correction_streams_write_to_shared_store_read_by_reports(
    spark, tmp_path
):
    folder = write_records(
        tmp_path,
        enrollments=[(1, 1, 2), (2, 1, 3)],
        grades=[(1, 1, 1, 10, 10)],
        grade_submissions=[(1, None, 1, 2, 60, 60)],
        grade_updates=[(2, 1, 30, None)],
    )
    add_file(folder, "grade_submissions", [(2, None, 1, 3, 90, 90)])
    add_file(folder, "grade_updates", [(1, 1, 20, 30)])
    db = Records(spark, folder)
    store = GradeStore(spark, folder).import_once(db.grades)
    queries = [
        grades.start_grade_entry(
            db.stream("grade_submissions", files_per_batch=1), db.enrollments, store
        ),
        grades.start_corrections(db.stream("grade_updates", files_per_batch=1), store),
    ]
    for query in queries:
        query.awaitTermination()
    store.compact(beyond=1)
    store.settle()

    grades_df = store.grades.read().select(
        "grade_id", "midterm", "final_exam", "update_count"
    )
    assert_rows(grades_df, [(1, 30, 30, 2), (2, 60, 60, 0), (3, 90, 90, 0)])
    assert_rows(courses.system_average(spark, folder), [(60.0,)])
