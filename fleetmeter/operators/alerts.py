"""Rollback alerts on arrival: a reading lower than the machine's latest earlier-arrived reading.

For a landed reading r, its reference p is, among readings of the same
machine that arrived before r (arrival order is loaded_at, then ingest_seq)
and are not later than r in meter time, the one with the newest reading_ts
(ties: largest smu). An alert is raised when r.smu < p.smu.

Readings that arrived in earlier micro-batches are found with a bucketed
as-of join (``series.asof_latest``) against the landed table. Earlier
arrivals inside the same micro-batch are found per machine with a Fenwick
tree over arrival rank, run on Arrow batches by ``applyInPandas``; a group
there is one machine's rows of one micro-batch, bounded by the trigger size.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import finite_or_null, strip_ws
from fleetmeter.functions.timecols import micros_between
from fleetmeter.operators.series import asof_latest



def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

ALERT_COLUMNS = ("ingest_seq", "serial", "reading_ts", "smu", "prev_ts", "prev_smu", "drop")
WITHIN_SCHEMA = "ingest_seq long, in_ts_us long, in_smu double"


def prepared(raw: DataFrame) -> DataFrame:
    """Trimmed serial and finite readings of landed rows that can take part in alerts."""
    df = raw.select(
        "ingest_seq", strip_ws("serial").alias("serial"), "reading_ts",
        finite_or_null("smu").alias("smu"), "loaded_at",
    )
    return df.where(F.col("serial").isNotNull() & F.col("smu").isNotNull())


def earlier_arrival_in_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per row: newest (ts, smu) among earlier arrivals of the group with ts <= its ts."""
    n = len(pdf)
    ts = pdf["ts_us"].to_numpy(dtype=np.int64)
    smu = pdf["smu"].to_numpy(dtype=np.float64)
    arrival = np.lexsort((pdf["ingest_seq"].to_numpy(), pdf["loaded_us"].to_numpy()))
    arr_rank = np.empty(n, dtype=np.int64)
    arr_rank[arrival] = np.arange(n)
    by_value = np.lexsort((smu, ts))
    key_rank = np.empty(n, dtype=np.int64)
    key_rank[by_value] = np.arange(n)
    tree = np.full(n + 1, -1, dtype=np.int64)
    best = np.full(n, -1, dtype=np.int64)
    for i in np.lexsort((arr_rank, ts)):
        j, m = int(arr_rank[i]), -1
        while j > 0:
            if tree[j] > m:
                m = tree[j]
            j -= j & -j
        best[i] = m
        j = int(arr_rank[i]) + 1
        k = key_rank[i]
        while j <= n:
            if tree[j] < k:
                tree[j] = k
            j += j & -j
    found = best >= 0
    src = by_value[np.where(found, best, 0)]
    return pd.DataFrame({
        "ingest_seq": pdf["ingest_seq"].to_numpy(),
        "in_ts_us": np.where(found, ts[src], None),
        "in_smu": np.where(found, smu[src], np.nan),
    }).astype({"in_ts_us": "Int64"})


def rollback_alerts(batch: DataFrame, earlier: DataFrame | None, bucket_seconds: int | None = None) -> DataFrame:
    """Alerts for the rows of ``batch`` given the rows that arrived before it (``earlier``)."""
    # ship the group function itself, so executors need not have this package installed
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = prepared(batch)
    within = (rows.select("ingest_seq", "serial", "smu",
                          micros_between(_epoch(), "reading_ts").alias("ts_us"),
                          micros_between(_epoch(), "loaded_at").alias("loaded_us"))
              .groupBy("serial").applyInPandas(earlier_arrival_in_group, WITHIN_SCHEMA))
    within = within.select(
        "ingest_seq",
        F.when(F.col("in_ts_us").isNotNull(), F.timestamp_add("MICROSECOND", F.col("in_ts_us"), _epoch())).alias("in_ts"),
        F.when(F.col("in_ts_us").isNotNull(), F.col("in_smu")).alias("in_smu"),
    )
    probes = rows.select("ingest_seq", "serial", "reading_ts", "smu")
    if earlier is not None:
        cands = prepared(earlier).select("serial", "reading_ts", "smu")
        probes = asof_latest(probes, cands, "serial", "reading_ts", "smu", bucket_seconds)
    else:
        probes = probes.withColumn("asof_ts", F.lit(None).cast("timestamp_ntz")).withColumn("asof_value", F.lit(None).cast("double"))
    both = probes.join(within, "ingest_seq", "left")
    a = F.struct(F.col("asof_ts").alias("t"), F.col("asof_value").alias("v"))
    b = F.struct(F.col("in_ts").alias("t"), F.col("in_smu").alias("v"))
    ref = F.when(F.col("asof_ts").isNull(), b).when(F.col("in_ts").isNull(), a).otherwise(F.greatest(a, b))
    out = both.withColumn("_p", ref).where(F.col("_p.t").isNotNull() & (F.col("smu") < F.col("_p.v")))
    return out.select(
        "ingest_seq", "serial", "reading_ts", "smu",
        F.col("_p.t").alias("prev_ts"), F.col("_p.v").alias("prev_smu"),
        (F.col("_p.v") - F.col("smu")).alias("drop"),
    )
