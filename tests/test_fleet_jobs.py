"""Worked cases of the fleet jobs. All rows are made up for the tests."""

from datetime import datetime, timedelta

import pytest

from fleetmeter.functions.timecols import wall_clock
from fleetmeter.operators.robust import source_reliability
from fleetmeter.operators.utilisation import fleet_daily_utilisation
from fleetmeter.plans.fleet_jobs import import_text_readings
from fleetmeter.sources.sinks import read_current
from support import shuffled_rows

TEXTS = {
    "2026-03-08 02:40:17": datetime(2026, 3, 8, 2, 40, 17),  # an hour that New York's clocks skip
    "2026-03-08T02:40:17": datetime(2026, 3, 8, 2, 40, 17),
    "2026-03-08": datetime(2026, 3, 8),
    "3/8/2026 02:40": datetime(2026, 3, 8, 2, 40),
    "2026-03-32": None,
    "13/01/2026": None,
    "2026": None,
    "2026-03-08 02:40:17+02:00": None,
    "": None,
    None: None,
}


def export(spark, texts):
    rows = [(i, " ABC12345", None, t, 5.0, "H", "Pm", datetime(2026, 4, 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "ingest_seq bigint, serial string, dbs_serial string, reading_ts string, smu double, "
                                       "smu_unit string, source string, loaded_at timestamp_ntz")


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_text_times_are_read_as_written(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = spark.createDataFrame([(t,) for t in TEXTS], "t string").select("t", wall_clock("t").alias("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r.t: r.ts for r in got} == TEXTS


def test_rows_without_a_date_are_set_aside_or_fail(spark, scratch_dir):
    df = export(spark, ["2026-03-08", "2026-03-32", None])
    assert [(r.ingest_seq, r.serial) for r in import_text_readings(df, scratch_dir).collect()] == [(0, "ABC12345")]
    assert {r.reading_ts for r in read_current(spark, scratch_dir).collect()} == {"2026-03-32", None}
    with pytest.raises(Exception, match="not a valid date: 2026-03-32"):
        import_text_readings(df.where("ingest_seq < 2"), strict=True).collect()
    assert import_text_readings(df.where("ingest_seq = 0"), strict=True).count() == 1


def test_hours_fall_on_the_days_they_were_worked(spark):
    day = datetime(2026, 1, 1)
    rows = [("A", day + timedelta(hours=12), day + timedelta(days=2), 36.0), ("B", day, day + timedelta(days=1), 0.0)]
    df = spark.createDataFrame(rows, "serial string, start_ts timestamp_ntz, end_ts timestamp_ntz, credit double")
    got = [(r.day.day, r.machines, r.working, r.hours, r.utilisation) for r in fleet_daily_utilisation(df).orderBy("day").collect()]
    assert got == [(1, 2, 1, 12.0, pytest.approx(1 / 3)), (2, 1, 1, 24.0, 1.0)]


def test_days_filled_by_one_interval_are_added_up_before_the_shuffle(spark):
    day = datetime(2026, 1, 1)
    rows = [(f"M{i}", day, day + timedelta(days=200), 2400.0 if i % 2 else 0.0) for i in range(50)]
    rows += [(r[0], r[2], r[2] + timedelta(hours=6), 6.0) for r in rows]
    df = spark.createDataFrame(rows, "serial string, start_ts timestamp_ntz, end_ts timestamp_ntz, credit double").repartition(2)
    out = fleet_daily_utilisation(df)
    got = {(r.machines, r.working, r.hours, r.utilisation) for r in out.where("day < '2026-07-20'").collect()}
    assert got == {(50, 25, 300.0, 0.25)}
    assert 200 <= max(shuffled_rows(out)) <= 2 * 200 + 50  # per task a row for each whole day; one per machine for the last day


def test_a_source_with_bad_entries_is_named(spark):
    start = datetime(2026, 1, 1)
    rows = [(d, "A", start + timedelta(days=d), 9e4 if d in (0, 7) else 1000.0 + d, "So" if d % 7 == 0 else "Pm") for d in range(14)]
    df = spark.createDataFrame(rows, "ingest_seq bigint, serial string, reading_ts timestamp_ntz, smu double, source string")
    got = {r.source: (r.readings, r.implausible, r.share, r.machines) for r in source_reliability(df).collect()}
    assert got == {"Pm": (12, 0, 0.0, 0), "So": (2, 1, 0.5, 1)}
