import math
import random
import struct

"""Properties that must hold whatever the data: order, partitioning, repeats, ranges."""

from pyspark.sql import functions as F

from fleetmeter.functions.render import render_double
from fleetmeter.operators.dedupe import dedupe_readings
from fleetmeter.operators.ingest import ingest_readings
from fleetmeter.operators.usage import capped_window_usage, usage_summary
from fleetmeter.sources.tables import read_readings, table_location
from support import compare_frames, data_dir


def _raw(spark):
    return read_readings(spark, table_location(data_dir("sf0.001"), "meter_readings"))


def test_result_ignores_row_order_and_partitioning(spark):
    raw = _raw(spark)
    base = usage_summary(ingest_readings(raw)).toPandas()
    shuffled = raw.orderBy(F.rand(7)).repartition(13)
    assert compare_frames(usage_summary(ingest_readings(shuffled)).toPandas(), base) == []


def test_resending_rows_changes_nothing(spark):
    raw = _raw(spark)
    base = usage_summary(ingest_readings(raw)).toPandas()
    resent = raw.sample(fraction=0.2, seed=3).withColumn("ingest_seq", F.col("ingest_seq") + F.lit(10 ** 18))
    again = usage_summary(ingest_readings(raw.unionByName(resent))).toPandas()
    assert compare_frames(again, base) == []


def test_dedupe_is_idempotent(spark):
    once = dedupe_readings(ingest_readings(_raw(spark)))
    assert compare_frames(dedupe_readings(once).toPandas(), once.toPandas()) == []


def test_window_totals_grow_and_averages_stay_in_range(spark):
    rows = capped_window_usage(ingest_readings(_raw(spark))).toPandas()
    assert rows["avg_daily"].between(0, 24).all()
    for _, g in rows.sort_values("window_days").groupby("serial"):
        assert g["total_hours"].is_monotonic_increasing


def test_score_lies_between_positive_inputs(spark):
    out = usage_summary(ingest_readings(_raw(spark))).toPandas()
    for _, r in out.iterrows():
        vals = [r[f"avg_daily_{n}d"] for n in (10, 30, 180, 365) if r[f"avg_daily_{n}d"] > 0]
        assert min(vals) - 1e-12 <= r["weighted_avg_usage"] <= max(vals) + 1e-12


def test_number_rendering_is_shortest_round_trip(spark):
    rng = random.Random(11)
    values = [1e-5, 1e16, 12345678.9, -0.0, 0.0, 100.0, 0.0001, 1.5e-7, 2.5e22, 1e100, 5e-324, 0.1 + 0.2, -3.5]
    values += [round(rng.uniform(0, 50000), rng.randint(0, 3)) for _ in range(1000)]
    while len(values) < 3000:
        v = struct.unpack("<d", struct.pack("<Q", rng.getrandbits(64)))[0]
        if math.isfinite(v):
            values.append(v)
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.text for r in render_double(df, "x").orderBy(F.monotonically_increasing_id()).collect()]
    bad = [(v, t) for v, t in zip(values, got) if t != repr(v)]
    assert bad == []


def test_timestamp_text_ignores_session_time_zone(spark):
    from datetime import datetime

    from fleetmeter.functions.render import render_timestamp

    # a wall-clock time that does not exist in New York (daylight-saving gap)
    df = spark.createDataFrame([(datetime(2026, 3, 8, 2, 40, 17),), (datetime(2025, 1, 2, 3, 4, 5, 120),)],
                               "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(render_timestamp("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2026-03-08 02:40:17", "2025-01-02 03:04:05.000120"]
