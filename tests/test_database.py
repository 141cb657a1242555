"""Jobs between tables of an embedded database, which runs in the process of the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetmeter.plans import usage_jobs
from fleetmeter.plans.common import table
from fleetmeter.schema import SchemaMismatch
from fleetmeter.sources.database import Database, replace_tables
from support import data_dir

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    db = Database(f"jdbc:derby:{tmp_path_factory.mktemp('db')}/db;create=true", {"driver": DRIVER}, {"meter_readings": "staged"}, 200)
    replace_tables(db, {"meter_readings": table(spark, data_dir("sf0.001"), "meter_readings")})
    return db


def rows(df):
    return sorted(map(str, df.collect()))


def tables_of(spark, db):
    named = db.read(spark, "", query="SELECT tablename FROM sys.systables WHERE tabletype = 'T'")
    return {r[0].upper() for r in named.collect()}


def test_input_is_read_in_parts_and_whole(spark, database):
    found = table(spark, database, "meter_readings")
    assert found.rdd.getNumPartitions() > 3
    assert rows(found) == rows(table(spark, data_dir("sf0.001"), "meter_readings"))
    sizes = [len(p) for p in found.rdd.glom().collect()]
    assert max(sizes) < 400


def test_same_summary_from_database_and_folder(spark, database):
    assert rows(usage_jobs.usage_summary(spark, database)) == rows(usage_jobs.usage_summary(spark, data_dir("sf0.001")))


def test_production_run_from_and_to_the_database(spark, database):
    for as_of in (datetime(2026, 3, 1), datetime(2025, 9, 1)):
        written = usage_jobs.refresh_usage_table(spark, database, as_of, out=database)
        assert rows(written) == rows(usage_jobs.usage_summary(spark, data_dir("sf0.001"), as_of))
        audit = {r.stage: r.rows for r in database.read(spark, "run_audit").collect()}
        assert audit["assets_kept"] == written.count() and len(audit) == 5
    assert tables_of(spark, database) == {"STAGED", "USAGE_SUMMARY", "RUN_AUDIT"}


def test_failures_leave_the_old_rows_of_all_tables(spark, database):
    replace_tables(database, {"one": spark.range(3), "two": spark.range(4)})
    before = tables_of(spark, database)
    with pytest.raises(Exception):  # while loading
        replace_tables(database, {"one": spark.range(9), "two": spark.range(9).select(F.assert_true(F.col("id") < 2).cast("bigint").alias("id"))})
    assert (database.read(spark, "one").count(), database.read(spark, "two").count()) == (3, 4)
    from fleetmeter.sources.database import _transaction

    with _transaction(spark, database) as statement:
        statement.executeUpdate('ALTER TABLE two ADD CONSTRAINT small CHECK ("id" < 5)')
    with pytest.raises(Exception):  # while moving the second table, after the first
        replace_tables(database, {"one": spark.range(9), "two": spark.range(9)})
    assert (database.read(spark, "one").count(), database.read(spark, "two").count()) == (3, 4)
    assert tables_of(spark, database) == before


def test_empty_results_and_missing_columns(spark, database):
    replace_tables(database, {"one": spark.range(0)})
    assert database.read(spark, "one").count() == 0
    replace_tables(database, {"pm_usage": spark.range(5).withColumnRenamed("id", "ingest_seq")})
    with pytest.raises(SchemaMismatch, match="missing column eqmfcd"):
        table(spark, database, "pm_usage")
