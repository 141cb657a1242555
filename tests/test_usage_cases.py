"""Hand-worked usage-summary cases (days relative to the anchor)."""

import math

import pytest

from builders import AS_OF, readings
from fleetmeter.operators.ingest import ingest_readings
from fleetmeter.operators.usage import usage_summary
from fleetmeter.settings import DEFAULT_SETTINGS

S = DEFAULT_SETTINGS.with_as_of(AS_OF)

CASES = {
    # both window ends are inclusive
    "A": ([(-10, 100), (-5, 150), (0, 200)], (100, 100, 100, 100, 100), 200, 6.082953),
    # 24 hours a day cap
    "B": ([(-2, 100), (-1, 200)], (24, 24, 24, 24, 24), 200, 1.459909),
    # single-pass rollback; the latest row is flagged
    "C": ([(-9, 100), (-7, 50), (-5, 60), (-3, 80), (-1, 70)], (20, 20, 20, 20, 20), 70, 1.216591),
    # an interval crossing a window start is left out; weights renormalise
    "D": ([(-40, 100), (-5, 450)], (0, 0, 350, 350, 350), 450, 1.451674),
    # a null voids both adjacent intervals
    "G": ([(-6, 100), (-4, None), (-2, 140), (-1, 150)], (10, 10, 10, 10, 10), 150, 0.608295),
    # a reading after the anchor is latest but outside every window
    "H": ([(-2, 100), (-1, 110), (3, 150)], (10, 10, 10, 10, 10), 150, 0.608295),
    # the cap uses fractional days
    "J": ([(-1, 100), (-0.75, 110)], (6, 6, 6, 6, 6), 110, 0.364977),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_worked_case(spark, case):
    rows, totals, latest, score = CASES[case]
    df = readings(spark, [("SN1",) + r for r in rows])
    out = usage_summary(ingest_readings(df), S).collect()
    assert len(out) == 1
    r = out[0]
    for n, total in zip((10, 30, 90, 180, 365), totals):
        assert math.isclose(r[f"avg_daily_{n}d"], min(total / n, 24.0), abs_tol=1e-12)
    assert math.isclose(r["annual_usage"], totals[-1], abs_tol=1e-9)
    assert r["smu"] == latest
    assert math.isclose(r["weighted_avg_usage"], score, abs_tol=1e-6)


@pytest.mark.parametrize("rows", [[(-5, 100), (-1, 100)], [(-1, 100)]], ids=["idle", "one_reading"])
def test_unscored_machines_are_dropped(spark, rows):
    df = readings(spark, [("SN1",) + r for r in rows])
    assert usage_summary(ingest_readings(df), S).count() == 0


def test_highest_reading_with_last_surviving_source(spark):
    # the second 120 at day -1 is a repeat of the first and is removed first
    df = readings(spark, [("SN1", -2, 100), ("SN1", -1, 120), ("SN1", -1, 110, "So"), ("SN1", -1, 120, "Ci")])
    r = usage_summary(ingest_readings(df), S).collect()[0]
    assert (r["smu"], r["source"]) == (120, "So")
    assert math.isclose(r["avg_daily_10d"], 2.0)


def test_empty_input_gives_typed_empty_frame(spark):
    df = readings(spark, [("SN1", -1, 100)]).limit(0)
    out = usage_summary(ingest_readings(df), S)
    assert out.count() == 0
    assert out.columns[:5] == ["serial", "dbs_serial", "smu", "reading_ts", "source"]


def test_null_serials_are_ignored(spark):
    df = readings(spark, [(None, -2, 100), (None, -1, 200), ("SN1", -2, 100), ("SN1", -1, 110)])
    out = usage_summary(ingest_readings(df), S).collect()
    assert [r["serial"] for r in out] == ["SN1"]


def test_series_split_over_many_buckets_gives_same_result(spark):
    rows = [("SN1", -300 + 3 * i, 1000 + 7 * i + (i % 5)) for i in range(100)]
    rows += [("SN1", -150, 500)]  # a rollback in the middle
    df = ingest_readings(readings(spark, rows))
    daily = usage_summary(df, S).collect()
    coarse = usage_summary(df, S.__class__(**{**S.__dict__, "bucket_seconds": 400 * 86400})).collect()
    assert len(daily) == len(coarse) == 1
    for c in daily[0].asDict():
        a, b = daily[0][c], coarse[0][c]
        assert (math.isclose(a, b, rel_tol=1e-12) if isinstance(a, float) else a == b), c


def test_flags_and_credits_do_not_depend_on_slice_width(spark, monkeypatch):
    import random

    from fleetmeter.operators import series
    from fleetmeter.operators.series import collapse_instants, flag_and_credit

    rng = random.Random(5)
    rows, smu = [], 1000.0
    for i in range(400):
        smu += rng.choice([0, 0.5, 3, 10, 30, -40])  # made-up meter walk with drops
        value = None if rng.random() < 0.05 else smu
        rows.append(("SN1", -60 + i * rng.choice([0.01, 0.1, 0.3]), value))
    df = ingest_readings(readings(spark, rows))
    results = []
    for width in (600, 3600, 86400, 400 * 86400):
        out = flag_and_credit(collapse_instants(df, bucket_seconds=width)).drop("_bucket")
        results.append(sorted(tuple(r) for r in out.collect()))
    for least in (7, 100, 1000):  # widths from row counts
        monkeypatch.setattr(series, "LEAST_ROWS", least)
        out = flag_and_credit(collapse_instants(df))
        assert out.select("_bucket").distinct().count() >= 300 / least
        results.append(sorted(tuple(r) for r in out.drop("_bucket").collect()))
    for other in results[1:]:
        assert len(other) == len(results[0])
        for a, b in zip(results[0], other):
            assert all((x == y) or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-12))
                       for x, y in zip(a, b))


def test_only_busy_machines_are_sliced(spark):
    from fleetmeter.operators.series import with_slices
    from fleetmeter.plans.usage_jobs import ingest_readings as ingest
    from support import data_dir

    df = ingest(spark, data_dir("sf0.1")).where("serial is not null")
    adaptive, hourly = (with_slices(df, "serial", width).groupBy("serial", "_bucket").count() for width in (None, 3600))
    slices = {r.serial: r["count"] for r in adaptive.groupBy("serial").count().where("count > 1").collect()}
    assert len(slices) < 10 and max(slices, key=slices.get) == "7HX40417" and slices["7HX40417"] >= 5
    assert adaptive.count() * 5 < hourly.count()
    assert adaptive.agg({"count": "max"}).first()[0] < 2500
