"""Feed extraction rules on small made-up raw rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetmeter.functions import one_year_before, plain_number
from fleetmeter.schema import DAILY_REPORTS, INSPECTIONS, PM_USAGE, SOS_SAMPLES
from fleetmeter.sources import feeds as fd

AS_OF = datetime(2026, 3, 1)
DAY = datetime(2026, 1, 15)


def _pm(spark, rows):
    return spark.createDataFrame(rows, PM_USAGE)


def test_pm_serial_normalisation(spark):
    rows = [(1, "AA", "0ABC12345", DAY, 10.0, 10.0, "H", " "),
            (2, "ZZ", "0ABC12345", DAY, 10.0, 10.0, "H", " "),
            (3, "AA", "0ABC1234", DAY, 10.0, 10.0, "H", " "),
            (4, "AA  ", "0ABC12345  ", DAY, 10.0, 10.0, "H", " ")]
    out = fd.extract(_pm(spark, rows), fd.pm_feed(), AS_OF).orderBy("ingest_seq").collect()
    assert [r.serial for r in out] == ["ABC12345", "0ABC12345", "0ABC1234", "ABC12345"]
    assert [r.dbs_serial for r in out] == ["0ABC12345", "0ABC12345", "0ABC1234", "0ABC12345  "]


def test_pm_junk_serials_and_codes(spark):
    rows = [(1, "AA", "  ", DAY, 1.0, 5.0, "H", " "), (2, "AA", ".X", DAY, 1.0, 5.0, "H", " "),
            (3, "AA", "/X", DAY, 1.0, 5.0, "H", " "), (4, "AA", "00X", DAY, 1.0, 5.0, "H", " "),
            (5, "AA", None, DAY, 1.0, 5.0, "H", " "),
            (6, "AA", "0A", DAY, 1.0, 5.0, "H", " "), (7, "AA", "0A", DAY, 1.0, 5.0, "H", "W"),
            (8, "AA", "0A", DAY, 1.0, 5.0, "H", "D"), (9, "AA", "0A", DAY, 1.0, 5.0, "H", "v "),
            (10, "AA", "0A", DAY, 1.0, 5.0, "H", None), (11, "AA", "0A", DAY, 1.0, 1.0, "H", " "),
            (12, "AA", "0A", DAY, 1.0, 5.0, "h ", " "), (13, "AA", "0A", DAY, 1.0, 5.0, "M", " ")]
    out = fd.extract(_pm(spark, rows), fd.pm_feed(), AS_OF).orderBy("ingest_seq").collect()
    assert [(r.ingest_seq, r.source) for r in out] == [(6, "Pm"), (7, "W"), (12, "Pm")]
    counts = {r.rule: r.rows for r in fd.rejections(_pm(spark, rows), fd.pm_feed(), AS_OF).collect()}
    assert counts == {"unit": 1, "serial": 5, "placeholder": 1, "code": 3, "date": 0, "kept": 3}


def test_trailing_year_bounds():
    assert one_year_before(datetime(2024, 2, 29, 10)) == datetime(2023, 2, 28, 10)
    assert one_year_before(AS_OF) == datetime(2025, 3, 1)


def test_pm_date_range_is_inclusive(spark):
    rows = [(1, "AA", "0A", datetime(2025, 3, 1), 1.0, 5.0, "H", " "),
            (2, "AA", "0A", datetime(2026, 3, 1), 1.0, 5.0, "H", " "),
            (3, "AA", "0A", datetime(2025, 2, 28, 23, 59), 1.0, 5.0, "H", " "),
            (4, "AA", "0A", datetime(2026, 3, 1, 0, 0, 1), 1.0, 5.0, "H", " ")]
    out = fd.extract(_pm(spark, rows), fd.pm_feed(), AS_OF)
    assert sorted(r.ingest_seq for r in out.collect()) == [1, 2]


def test_dealer_serial_for_main_maker(spark):
    rows = [(1, "ABC12345", "caterpillar ", DAY, 5.0, "Hours"), (2, None, "CATERPILLAR", DAY, 5.0, "Hours"),
            (3, "ABC12345", "OTHER", DAY, 5.0, "hours"), (4, "ABC12345", None, DAY, 5.0, "Hours"),
            (5, "ABC12345", "CATERPILLAR", DAY, 1.0, "Hours"), (6, "ABC12345", "CATERPILLAR", DAY, 0.0, "Miles")]
    out = fd.extract(spark.createDataFrame(rows, INSPECTIONS), fd.inspections_feed(), AS_OF).orderBy("ingest_seq")
    assert [(r.ingest_seq, r.dbs_serial) for r in out.collect()] == [(1, "0ABC12345"), (2, "0"), (3, "ABC12345"),
                                                                   (4, "ABC12345")]


def test_daily_repeats_collapse(spark):
    rows = [(7, "S1", "CAT", DAY, 5.0, "Hours"), (7, "S1", "CAT", DAY, 5.0, "Hours"), (9, "S1", "CAT", DAY, 5.0, "Hours")]
    out = fd.extract(spark.createDataFrame(rows, DAILY_REPORTS), fd.daily_feed(), AS_OF).collect()
    assert [(r.ingest_seq, r.dbs_serial) for r in out] == [(7, "0S1")]


@pytest.mark.parametrize("text,value", [("12.345", 12.35), (" 12.344 ", 12.34), ("-1.005", -1.01), ("1234", 1234.0),
                                        ("x", None), ("N/A", None), ("1234 hrs", None), ("1,234", None), ("", None)])
def test_meter_text_parsing(spark, text, value):
    got = spark.range(1).select(plain_number(F.lit(text), 2).alias("v")).first().v
    assert got == value


def test_samples_rules_and_merge(spark):
    rows = [(1, "S1", "0S1", DAY, "1234", "H", "ENG1", "ENGINE"), (2, "S1", "0S1", DAY, "1234.00", "h", "eng2", "ENGINE"),
            (3, "LOS1", "0S1", DAY, "5", "H", "ENG1", "ENGINE"), (4, "S1", "0S1", DAY, " ", "H", "ENG1", "ENGINE"),
            (5, "S1", "0S1", DAY, "7", "H", "ENG1", "ENGINE REAR "), (6, "S1", "0S1", DAY, "7", "H", "HYD", "ENGINE"),
            (7, "S1", "0S1", DAY, "N/A", "H", "ENG1", "ENGINE"), (8, "S1", "0S1", DAY, "8", "H", "ENG1", None)]
    raw = spark.createDataFrame(rows, SOS_SAMPLES)
    out = fd.extract(raw, fd.samples_feed(), AS_OF).orderBy("ingest_seq").collect()
    assert [(r.ingest_seq, r.smu, r.smu_unit) for r in out] == [(1, 1234.0, "H"), (2, 1234.0, "h"), (7, None, "H")]
    assert [r.ingest_seq for r in fd.rejected_meter_text(raw, AS_OF).collect()] == [7]


def test_timestamp_parsing_strict_and_lenient(spark):
    from fleetmeter.functions.timecols import parse_timestamps

    df = spark.createDataFrame([("2025-01-02 03:04:05",), ("not a time",)], "t string")
    lenient = parse_timestamps(df, "t", strict=False).collect()
    assert [r.t for r in lenient] == [datetime(2025, 1, 2, 3, 4, 5)]
    with pytest.raises(Exception):
        parse_timestamps(df, "t", strict=True).collect()
