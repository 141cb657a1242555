"""Queries whose output is bounded rather than fixed: approximations, fits, open rules."""

import itertools
import math

import numpy as np
import pandas as pd

from fleetmeter.plans import quality_jobs, usage_jobs
from fleetmeter.functions.text import WHITESPACE_CLASS as WS
from support import data_dir, duck

STRIP = f"'^{WS}+|{WS}+$'"

BASE = "odd"


def test_latency_quantiles_within_rank_error(spark):
    base = data_dir(BASE)
    got = quality_jobs.feed_latency_quantiles(spark, base).toPandas().set_index("source")
    con = duck(base)
    delays = con.execute(f"""
        SELECT coalesce(regexp_replace(source, {STRIP}, '', 'g'), 'unknown') AS source,
               (epoch_us(loaded_at) - epoch_us(reading_ts)) / 3600000000.0 AS d
        FROM meter_readings""").df()
    for source, g in delays.groupby("source"):
        vals = np.sort(g["d"].to_numpy())
        n = len(vals)
        row = got.loc[source]
        assert row["rows"] == n
        assert row["late_rows"] == int((vals > 480).sum())
        for q, col in ((0.5, "p50_hours"), (0.95, "p95_hours")):
            exact_rank = math.ceil(q * n)
            ranks = np.nonzero(np.isclose(vals, row[col], rtol=0, atol=1e-9))[0] + 1
            assert len(ranks) and min(abs(ranks - exact_rank)) <= max(1, 0.01 * n)


def test_active_machines_within_five_percent(spark):
    base = data_dir(BASE)
    got = quality_jobs.approx_active_machines(spark, base).toPandas()
    exact = duck(base).execute(f"""
        WITH t AS (SELECT regexp_replace(serial, {STRIP}, '', 'g') AS serial,
                          regexp_replace(source, {STRIP}, '', 'g') AS source, reading_ts FROM meter_readings)
        SELECT CAST(date_trunc('month', reading_ts) AS DATE) AS month, source, count(DISTINCT serial) AS m
        FROM t WHERE serial IS NOT NULL AND serial <> '' GROUP BY ALL""").df()
    got["month"] = pd.to_datetime(got["month"])
    exact["month"] = pd.to_datetime(exact["month"])
    merged = got.merge(exact, on=["month", "source"], how="outer")
    assert merged["machines"].notna().all() and merged["m"].notna().all()
    assert ((merged["machines"] - merged["m"]).abs() <= 0.05 * merged["m"]).all()


def test_usage_quantiles_are_ordered_actual_values(spark):
    base = data_dir(BASE)
    q = usage_jobs.usage_quantiles(spark, base).toPandas().sort_values("q")
    summary = usage_jobs.usage_summary(spark, base).toPandas()
    vals = np.sort(summary["avg_daily_30d"].to_numpy())
    assert (q["machines"] == len(vals)).all()
    assert q["value"].is_monotonic_increasing
    for _, r in q.iterrows():
        ranks = np.nonzero(np.isclose(vals, r["value"], rtol=0, atol=1e-12))[0] + 1
        assert min(abs(ranks - math.ceil(r["q"] * len(vals)))) <= max(1, 0.01 * len(vals))


def test_learned_weights_are_near_optimal(spark):
    from fleetmeter.functions import days_before, ts_lit
    from fleetmeter.operators import usage
    from fleetmeter.plans.common import ingested
    from fleetmeter.operators.series import reading_series
    from fleetmeter.settings import DEFAULT_SETTINGS as S
    from pyspark.sql import functions as F

    base = data_dir(BASE)
    out = usage_jobs.learn_usage_weights(spark, base).toPandas()
    w = out.sort_values("window_days")["weight"].to_numpy()
    assert (w >= 0).all() and abs(w.sum() - 1) < 1e-6
    cutoff = days_before(S.as_of, 30)
    series = reading_series(ingested(spark, base))
    feats = [10, 30, 180, 365]
    cols = [F.least(usage.window_total(n, ts_lit(cutoff), S, ts_lit(days_before(cutoff, n))) / n, F.lit(24.0)).alias(f"f{n}")
            for n in feats]
    cols.append((usage.window_total(30, ts_lit(S.as_of), S, ts_lit(days_before(S.as_of, 30))) / 30).alias("y"))
    data = series.groupBy("serial").agg(*cols).where("f365 > 0").toPandas()
    X, y = data[[f"f{n}" for n in feats]].to_numpy(), data["y"].to_numpy()
    assert out["training_rows"].iloc[0] == len(y)
    best = min(np.mean((X @ np.array(g) / 20 - y) ** 2)
               for g in itertools.product(range(21), repeat=4) if sum(g) == 20)
    assert out["mse"].iloc[0] <= best * 1.01 + 1e-12
    assert math.isclose(out["mse"].iloc[0], np.mean((X @ w - y) ** 2), rel_tol=1e-9)


def test_open_queries_run_and_keep_their_shape(spark):
    base = data_dir(BASE)
    robust = usage_jobs.last_known_smu_robust(spark, base).toPandas()
    assert robust["serial"].is_unique
    assert (robust["smu"].dropna().between(1, 200000)).all()
    variants = quality_jobs.serial_variant_matching(spark, base).toPandas()
    assert not variants.duplicated(["table_name", "variant"]).any()
    assert (variants.loc[~variants["is_variant"], "variant"] == variants.loc[~variants["is_variant"], "canonical_serial"]).all()
