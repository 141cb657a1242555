"""The robust last reading on small series made up for the test."""

from datetime import datetime, timedelta

import pytest

from fleetmeter.operators.robust import last_known_robust

SCHEMA = "ingest_seq bigint, serial string, reading_ts timestamp_ntz, smu double, source string"
START = datetime(2026, 1, 1)


def readings(spark, series):
    """Daily readings; an entry may hold several (source, value) pairs of one instant."""
    rows = []
    for serial, values in series.items():
        for day, at_once in enumerate(values):
            for source, smu in at_once if isinstance(at_once, list) else [("Pm", at_once)]:
                rows.append((len(rows), serial, START + timedelta(days=day), smu, source))
    return spark.createDataFrame(rows, SCHEMA)


def test_bad_entries_do_not_become_the_last_reading(spark):
    series = {
        "one low entry": [1000.0, 1010.0, 50.0, 1030.0],
        "one high entry": [1000.0, 90000.0, 1020.0],
        "two levels with equal support": [1000.0, 1010.0, 50.0, 52.0],
        "new meter": [1000.0, 1010.0, 50.0, 52.0, 60.0, 70.0],
        "sources disagree": [1000.0, 1010.0, [("So", 8000.0), ("Pm", 1020.0)]],
        "single reading": [7.0],
        "no reading": [None],
    }
    got = {r.serial: r.smu for r in last_known_robust(readings(spark, series)).collect()}
    assert got == {"one low entry": 1030.0, "one high entry": 1020.0, "two levels with equal support": 1010.0,
                   "new meter": 70.0, "sources disagree": 1020.0, "single reading": 7.0, "no reading": None}


@pytest.mark.parametrize("chunk", [20, 37])
def test_chunks_do_not_change_the_result(spark, chunk):
    values = [1000.0 + 9 * d if d % 7 else 20.0 + 300 * d for d in range(150)]
    df = readings(spark, {"A": values, "B": values[:60]})
    assert sorted(last_known_robust(df, chunk=chunk).collect()) == sorted(last_known_robust(df).collect())
