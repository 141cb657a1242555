"""Small hand-built reading tables for the worked cases.

All rows are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from fleetmeter.schema import METER_READINGS

AS_OF = datetime(2026, 3, 1)


def readings(spark, rows):
    """rows: (serial, day offset from AS_OF, smu[, source[, dbs_serial]]) in arrival order."""
    out = []
    for i, r in enumerate(rows):
        serial, day, smu = r[0], r[1], r[2]
        source = r[3] if len(r) > 3 else "Bd"
        dbs = r[4] if len(r) > 4 else ("0" + serial if serial else None)
        ts = AS_OF + timedelta(days=day)
        smu = None if smu is None else float(smu)
        out.append((1000 + i, serial, dbs, ts, smu, "H", source, ts + timedelta(hours=1)))
    return spark.createDataFrame(out, METER_READINGS)


def write_tables(spark, folder, **frames):
    """Write frames as ``<name>.parquet`` folders into ``folder`` and return it."""
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
