"""Hand-worked cleaning, masking, filling and priority cases."""

import math
from datetime import timedelta

from pyspark.sql import functions as F

from builders import AS_OF, readings
from fleetmeter.operators import cleaning
from fleetmeter.operators.dedupe import resolve_by_priority
from fleetmeter.operators.ingest import ingest_readings
from fleetmeter.operators.reports import period_report, ratio_report


def _case_k(spark):
    rows = [(0, 0.5), (1, 100), (2, 100), (4, 120), (4, 110), (5, 200), (7, 210), (8, 205)]
    return ingest_readings(readings(spark, [("SN1", d - 400, v) for d, v in rows]))


def test_clean_readings_case_k(spark):
    out = cleaning.clean_readings(_case_k(spark)).orderBy("reading_ts").collect()
    assert [(r.smu, r.smu_diff, r.days_diff, r.daily_smu) for r in out] == [(120, 20, 2, 10), (210, 10, 2, 5)]
    # the day-0 reading of 0.5 is outside the plausible range, so day 1 is first seen
    assert all(r.first_seen_ts == AS_OF + timedelta(days=1 - 400) for r in out)
    assert cleaning.first_seen(_case_k(spark)).collect()[0].first_seen_ts == AS_OF + timedelta(days=1 - 400)


def test_reports_case_k(spark):
    clean = cleaning.clean_readings(_case_k(spark))
    span = period_report(clean).collect()[0]
    assert all(span[f"avg_daily_{n}d"] is None for n in (10, 30, 90, 180, 365))
    assert span.avg_yearly_usage == 1826.2
    assert span.weighted_avg_usage == 0.0
    assert period_report(clean, nullable_score=True).collect()[0].weighted_avg_usage is None
    assert ratio_report(clean).collect()[0].avg_daily_10d == 7.5


def _rates(spark, values):
    rows = [(i, "D1", i, float(i + 1), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "ingest_seq long, dbs_serial string, d int, smu double, daily_smu double")
    df = df.withColumn("reading_ts", F.timestamp_add("DAY", F.col("d"), F.lit("2025-01-01").cast("timestamp_ntz")))
    return df.select("ingest_seq", "dbs_serial", "reading_ts", "smu", "daily_smu")


def test_interpolation_case_l(spark):
    out = cleaning.interpolate_rate(_rates(spark, [None, 2.0, None, None, 8.0, None])).orderBy("ingest_seq")
    assert [r.daily_smu for r in out.collect()] == [None, 2.0, 4.0, 6.0, 8.0, 8.0]


def test_interpolation_case_m_across_buckets(spark):
    values = [0.0] + [None] * 12 + [13.0]
    out = cleaning.interpolate_rate(_rates(spark, values), bucket_seconds=2 * 86400).orderBy("ingest_seq").collect()
    got = [r.daily_smu for r in out]
    assert got[:11] == [float(i) for i in range(11)]
    assert got[11:] == [None, None, 13.0]


def test_iqr_mask_case_n(spark):
    df = _rates(spark, [4.0, 5.0, 6.0, 7.0, 20.0, 30.0])
    out = cleaning.mask_iqr_outliers(df).orderBy("ingest_seq").collect()
    assert [r.daily_smu for r in out] == [4.0, 5.0, 6.0, 7.0, None, None]


def test_priority_case_o(spark):
    df = ingest_readings(readings(spark, [("SN1", -1, 100, "Bd"), ("SN1", -1, 120, "Ci"),
                                          ("SN1", -1, 120, "So"), ("SN1", -1, 120, "W")]))
    out = resolve_by_priority(df).collect()
    assert [(r.smu, r.source) for r in out] == [(120, "W")]


def test_whole_day_deltas_negative_gap_by_meter(spark):
    # meter-ordered differences may run backwards in time
    df = ingest_readings(readings(spark, [("SN1", -10, 100), ("SN1", -12, 110), ("SN1", -5, 130)]))
    out = cleaning.clean_readings_by_meter(df).orderBy("smu").collect()
    assert [(r.smu, r.days_diff) for r in out] == [(130, 7)]
    assert math.isclose(out[0].daily_smu, 20 / 7)


def test_quartiles_of_any_spread(spark):
    import random

    import numpy as np

    rng = random.Random(8)
    groups = {"one": [3.5], "two": [1.0, 24.0], "same": [7.25] * 900, "ends": [0.0] * 5 + [24.0] * 6,
              "near": [8.0 + rng.random() / 1e6 for _ in range(501)], "wide": [rng.uniform(0, 24) for _ in range(998)],
              "mixed": [rng.choice([0.0, 8.0, 8.0, rng.uniform(0, 24)]) for _ in range(700)]}
    values = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double").repartition(3)
    for ranges in (1, 7, 4096):
        found = {r.k: (r.q1, r.q3) for r in cleaning.quartiles(values, "k", "v", (0.0, 24.0), ranges).collect()}
        assert found.keys() == groups.keys()
        for k, vs in groups.items():
            assert np.allclose(found[k], np.percentile(vs, [25, 75]), rtol=1e-12)
    plan = cleaning.mask_iqr_outliers(_rates(spark, [1.0]))._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan
