"""Differences between loads, versions of result tables, and counts of a run."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from builders import readings
from fleetmeter.operators.comparison import differing_months, load_differences, load_digests
from fleetmeter.operators.identity import canonical_serial
from fleetmeter.operators.ingest import count_stages
from fleetmeter.plans import usage_jobs
from fleetmeter.plans.fleet_jobs import import_text_readings
from fleetmeter.plans.common import output_root
from fleetmeter.sources import sinks
from support import data_dir


def differences(a, b):
    return {(r.serial, r.month): (r.added, r.removed, r.changed) for r in load_differences(a, b).collect()}


def test_rows_added_removed_changed_and_moved(spark):
    nan = float("nan")
    rows = [("A", -1, 5), ("A", -2, nan), ("A", -40, 7), ("B", -1, None), (None, -1, 3), ("C", -1, 1), ("D", -1, 2)]
    old = readings(spark, rows)
    assert differences(old, old.orderBy(F.desc("ingest_seq"))) == {}
    new = old.where("ingest_seq != 1005").withColumn("smu", F.when(F.col("ingest_seq") == 1004, 4.0).otherwise(F.col("smu")))
    new = new.withColumn("serial", F.when(F.col("ingest_seq") == 1006, F.lit("A")).otherwise(F.col("serial")))
    new = new.unionByName(readings(spark, [("A", -39, 8)]).withColumn("ingest_seq", F.lit(2000).cast("bigint")))
    feb, jan = date(2026, 2, 1), date(2026, 1, 1)
    expected = {("A", feb): (1, 0, 0), ("A", jan): (1, 0, 0), (None, feb): (0, 0, 1), ("C", feb): (0, 1, 0), ("D", feb): (0, 1, 0)}
    assert differences(old, new) == expected
    assert differences(new, old) == {k: (removed, added, changed) for k, (added, removed, changed) in expected.items()}
    stored_before = load_digests(old)
    assert {tuple(r) for r in differing_months(stored_before, load_digests(new)).collect()} == set(expected)


def test_of_two_overlapping_runs_one_wins(spark, scratch_dir, monkeypatch):
    audit, inner = usage_jobs.run_audit, []

    def overlapped(*args):
        if not inner:  # another run begins and ends while this one is at work
            inner.append(True)
            usage_jobs.refresh_usage_table(spark, data_dir("sf0.001"), datetime(2025, 9, 1), out=scratch_dir)
        return audit(*args)

    monkeypatch.setattr(usage_jobs, "run_audit", overlapped)
    with pytest.raises(sinks.ConcurrentRun):
        usage_jobs.refresh_usage_table(spark, data_dir("sf0.001"), out=scratch_dir)
    kept = sinks.read_current(spark, scratch_dir, "usage_summary").count()
    assert kept == usage_jobs.usage_summary(spark, data_dir("sf0.001"), datetime(2025, 9, 1)).count()
    assert sinks.last_commit(spark, scratch_dir) == 1


def test_a_number_taken_meanwhile_is_passed_over(spark, scratch_dir, monkeypatch):
    sinks.replace_table(spark.range(3), scratch_dir)
    monkeypatch.setattr(sinks, "last_commit", lambda *_: 0)  # as seen just before the other run published
    sinks.replace_table(spark.range(5), scratch_dir)
    monkeypatch.undo()
    assert (sinks.last_commit(spark, scratch_dir), sinks.read_current(spark, scratch_dir).count()) == (2, 5)


def test_backfill_rewrites_only_the_dates_asked_for(spark, scratch_dir):
    base, dates = data_dir("sf0.001"), [datetime(2025, 11, 1), datetime(2025, 12, 1), datetime(2026, 1, 1)]
    usage_jobs.usage_backfill(spark, base, dates, out=scratch_dir)
    before = sinks._current_folders(spark, scratch_dir)
    again = usage_jobs.usage_backfill(spark, base, dates[1:2], out=scratch_dir)
    after = sinks._current_folders(spark, scratch_dir)
    assert {d for d in after if after[d] != before[d]} == {str(dates[1])}
    assert {r.as_of for r in again.select("as_of").distinct().collect()} == {dates[1]}
    whole = sinks.read_partitions(spark, scratch_dir, again.schema)
    assert {r.as_of for r in whole.select("as_of").distinct().collect()} == set(dates)


def test_stages_are_counted_in_one_scan(spark):
    raw = usage_jobs.read_readings(spark, data_dir("odd"))
    counted = count_stages(raw)
    ingested = usage_jobs.ingest_readings(spark, data_dir("odd"))
    assert {r.stage: r.rows for r in counted.collect()} == {
        "read": raw.count(), "ingested": ingested.count(), "deduplicated": usage_jobs.dedupe(spark, data_dir("odd")).count(),
        "assets_analysed": ingested.select("serial").where("serial is not null").distinct().count()}
    assert counted._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("FileScan parquet") == 1
    assert {r.rows for r in count_stages(raw.where("false")).collect()} == {0}


def test_combined_prefixes(spark):
    cases = {"LOS0ABC12345": "ABC12345", "0LOSABC12345 ": "ABC12345", "los12345": "LOS12345", "0LOS12345": "LOS12345",
             "00../abcd123456": "ABCD123456", "07HX40417": "7HX40417", "0LOS": "0LOS", "": ""}
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    assert {r.c: r.s for r in df.select("c", canonical_serial("c").alias("s")).collect()} == cases


def test_each_export_has_its_own_quarantine(spark, scratch_dir):
    exports = []
    for n in (1, 2):
        rows = readings(spark, [("A", -1, 5)] * n).withColumn("reading_ts", F.lit(f"no date {n}"))
        rows.write.parquet(f"{scratch_dir}/export{n}")
        exports.append(spark.read.parquet(f"{scratch_dir}/export{n}"))
        import_text_readings(exports[-1])
    for n, export in enumerate(exports, 1):
        root = output_root(spark, "import_text_readings", None, "\n".join(sorted(export.inputFiles())))
        assert [r.reading_ts for r in sinks.read_current(spark, root).collect()] == [f"no date {n}"] * n
