"""Table reading and replacing, schema checks, and the shape of the physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from fleetmeter.operators.ingest import ingest_readings
from fleetmeter.operators.usage import usage_summary
from fleetmeter.plans import usage_jobs
from fleetmeter.schema import SchemaMismatch
from fleetmeter.sources.sinks import current_version, read_current, replace_table
from fleetmeter.sources.tables import read_readings, table_location
from support import data_dir, shuffled_rows


def test_replace_table_switches_versions(spark, tmp_path):
    root = str(tmp_path / "t")
    replace_table(spark.range(3), root)
    first = current_version(spark, root)
    replace_table(spark.range(5), root)
    assert current_version(spark, root) != first
    assert read_current(spark, root).count() == 5


def test_failed_write_keeps_previous_version(spark, tmp_path):
    root = str(tmp_path / "t")
    replace_table(spark.range(3), root)
    bad = spark.range(4).select(F.assert_true(F.col("id") < 2).alias("x"))
    with pytest.raises(Exception):
        replace_table(bad, root)
    assert read_current(spark, root).count() == 3


def test_missing_column_fails_before_reading(spark, tmp_path):
    path = str(tmp_path / "meter_readings.parquet")
    read_readings(spark, table_location(data_dir("sf0.001"), "meter_readings")).drop("smu").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column smu"):
        read_readings(spark, path)


def test_wrong_type_fails(spark, tmp_path):
    path = str(tmp_path / "meter_readings.parquet")
    df = read_readings(spark, table_location(data_dir("sf0.001"), "meter_readings"))
    df.withColumn("smu", F.col("smu").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="column smu is string"):
        read_readings(spark, path)


def test_optional_loaded_at_may_be_absent(spark, tmp_path):
    path = str(tmp_path / "meter_readings.parquet")
    read_readings(spark, table_location(data_dir("sf0.001"), "meter_readings")).drop("loaded_at").write.parquet(path)
    assert "loaded_at" in read_readings(spark, path).columns


def test_jdbc_table_reads_like_parquet(spark, tmp_path):
    # an embedded, in-process database; no server is started
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    src = read_readings(spark, table_location(data_dir("sf0.001"), "meter_readings"))
    src.write.format("jdbc").options(url=url, dbtable="METER_READINGS", driver="org.apache.derby.iapi.jdbc.AutoloadedDriver").save()
    db = read_readings(spark, {"url": url, "dbtable": "METER_READINGS",
                              "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    assert db.count() == src.count()
    assert db.schema.simpleString() == src.schema.simpleString()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_usage_summary_runs_without_python(spark):
    plan = _plan(usage_jobs.usage_summary(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_usage_summary_pushes_down_and_prunes(spark):
    df = usage_jobs.usage_summary_as_loaded(spark, data_dir("sf0.001"))
    pushed = re.findall(r"PushedFilters: \[[^\]]*\]", _plan(df))
    assert pushed and all("LessThanOrEqual(loaded_at," in p for p in pushed)


def test_usage_summary_shuffles_full_rows_twice_at_most(spark):
    raw = read_readings(spark, table_location(data_dir("sf0.001"), "meter_readings"))
    plan = usage_summary(ingest_readings(raw))._jdf.queryExecution().sparkPlan().toString()
    exchanges = plan.count("Exchange hashpartitioning")
    assert exchanges <= 8


def _final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_usage_summary_reads_its_input_once(spark):
    plan = _final_plan(usage_jobs.usage_summary(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("job", ["capped_intervals", "monthly_credited_hours", "overcap_intervals", "rollback_summary",
                                 "longest_reading_gap", "capped_window_usage"])
def test_jobs_on_meter_values_shuffle_all_rows_twice(spark, tmp_path, job):
    n = 1100  # enough for a machine to be cut into slices
    spark.range(n).select(
        F.col("id").alias("ingest_seq"), F.lit("A").alias("serial"), F.lit("0A").alias("dbs_serial"),
        F.expr("timestamp_ntz '2026-01-01 00:00:00' + make_dt_interval(0, id)").alias("reading_ts"),
        F.col("id").cast("double").alias("smu"), F.lit("H").alias("smu_unit"), F.lit("Pm").alias("source"),
    ).write.parquet(str(tmp_path / "meter_readings.parquet"))
    assert shuffled_rows(getattr(usage_jobs, job)(spark, str(tmp_path))).count(n) == 2


def test_clean_readings_reads_its_input_once(spark):
    from fleetmeter.operators.cleaning import clean_readings
    from fleetmeter.plans.common import ingested

    plan = _final_plan(clean_readings(ingested(spark, data_dir("sf0.001"))))
    assert plan.count("FileScan parquet") == 1
