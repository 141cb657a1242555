"""Runs that fail, repeat or change their date, on folders made here."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetmeter.functions import plain_number
from fleetmeter.operators.identity import identity_groups
from fleetmeter.plans import streaming_jobs, usage_jobs
from fleetmeter.session import scratch_folder
from fleetmeter.sources.sinks import read_current
from support import data_dir


@pytest.fixture(scope="module")
def folder_table(spark, tmp_path_factory):
    """The reading table as a folder of several files."""
    base = str(tmp_path_factory.mktemp("tables"))
    source = spark.read.parquet(f"{data_dir('sf0.001')}/meter_readings.parquet")
    source.repartition(3).write.parquet(f"{base}/meter_readings.parquet")
    return base


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_a_folder_table(spark, folder_table, scratch_dir):
    latest = streaming_jobs.stream_latest_reading(spark, folder_table, out=f"{scratch_dir}/a")
    assert _rows(latest) == _rows(usage_jobs.latest_reading(spark, folder_table).select(latest.columns))
    ingested = streaming_jobs.stream_ingest_readings(spark, folder_table, out=f"{scratch_dir}/b")
    assert ingested.count() == usage_jobs.ingest_readings(spark, folder_table).count()
    assert streaming_jobs.stream_rollback_alerts(spark, folder_table, out=f"{scratch_dir}/c").count() > 0


def test_each_date_has_its_own_stream_state(spark, folder_table, scratch_dir):
    for as_of in (datetime(2026, 3, 1), datetime(2025, 12, 1)):
        got = streaming_jobs.incremental_usage_refresh(spark, folder_table, as_of, out=scratch_dir)
        assert got.count() == usage_jobs.usage_summary(spark, folder_table, as_of).count()


def test_failed_refresh_leaves_both_tables(spark, folder_table, scratch_dir, monkeypatch):
    usage_jobs.refresh_usage_table(spark, folder_table, out=scratch_dir)
    before = [_rows(read_current(spark, scratch_dir, part)) for part in ("usage_summary", "run_audit")]

    def fail(*_):
        raise RuntimeError("no audit")

    monkeypatch.setattr(usage_jobs, "run_audit", fail)
    with pytest.raises(RuntimeError):
        usage_jobs.refresh_usage_table(spark, folder_table, datetime(2025, 9, 1), out=scratch_dir)
    assert [_rows(read_current(spark, scratch_dir, part)) for part in ("usage_summary", "run_audit")] == before


def test_backfill_clears_dates_without_rows(spark, folder_table, scratch_dir):
    usage_jobs.usage_backfill(spark, folder_table, out=f"{scratch_dir}/out")
    newer = spark.read.parquet(f"{folder_table}/meter_readings.parquet").where("reading_ts >= timestamp_ntz'2026-01-10 00:00:00'")
    newer.write.parquet(f"{scratch_dir}/newer/meter_readings.parquet")
    again = usage_jobs.usage_backfill(spark, f"{scratch_dir}/newer", out=f"{scratch_dir}/out")
    fresh = usage_jobs.usage_backfill(spark, f"{scratch_dir}/newer", out=f"{scratch_dir}/fresh")
    assert _rows(again) == _rows(fresh)


def test_long_chains_of_serials_are_one_machine(spark):
    links = [(f"s{i:03}", f"d{j:03}") for i in range(300) for j in (i, i + 1)]
    rows = identity_groups(spark.createDataFrame(links, "serial string, dbs_serial string")).distinct().collect()
    assert {tuple(r)[1:] for r in rows} == {("s000", 300, 301)} and len(rows) == 300


def test_long_numbers_keep_their_value(spark):
    texts = ["12345678901234567890", "9" * 60, "1.005"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(plain_number(F.col("t"), 2)).collect()
    assert [r[0] for r in got] == [1.2345678901234567e19, 1e60, 1.01]


def test_only_local_sessions_choose_a_folder():
    assert scratch_folder("local[8]", "/x") == scratch_folder("local", "/x") == "/x"
    for master in ("yarn", "spark://host:7077", "local-cluster[3,2,1024]", "k8s://host"):
        with pytest.raises(RuntimeError):
            scratch_folder(master)
