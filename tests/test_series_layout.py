"""The series laid out in files: positions, and single machines found by the index."""

import random

import pytest

from builders import readings
from fleetmeter.sources import layout
from fleetmeter.sources.sinks import current_version


def ordered(rows):
    return sorted(rows, key=lambda r: (r.serial is None, r.serial or "", r.reading_ts, r.ingest_seq))


@pytest.fixture()
def many_files(spark):
    """Keep Spark from joining the files of a small test table into one."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_a_machine_is_read_in_order_from_its_own_files(spark, tmp_path, many_files):
    rng = random.Random(5)
    names = ["HOT"] * 400 + [f"M{i:03}" for i in range(200)] + ["É1", "", None, None] * 5
    table = readings(spark, [(name, rng.randrange(-90, 0), 5) for name in rng.sample(names, len(names))])
    root = str(tmp_path / "t")
    layout.write_series(table, root)
    want = ordered(table.collect())
    got = sorted(layout.read_series(spark, root).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, len(names) + 1))
    assert [r.ingest_seq for r in got] == [r.ingest_seq for r in want]

    files = spark.read.parquet(f"{current_version(spark, root)}/{layout.INDEX}")
    assert files.where("'HOT' between first_serial and last_serial").count() > 1  # a busy machine runs over several files
    for serials in (["HOT"], ["M007", "É1"], [""]):
        some = layout.read_series(spark, root, serials)
        assert {(r.position, r.ingest_seq) for r in some.collect()} == {(i, r.ingest_seq) for i, r in enumerate(want, 1) if r.serial in serials}
    one = layout.read_series(spark, root, ["M007"])
    assert len([f for f in one.inputFiles() if f"/{layout.ROWS}/" in f]) < files.count()


def test_empty_tables_and_unknown_machines(spark, tmp_path):
    root = str(tmp_path / "t")
    layout.write_series(readings(spark, [("A", 0, 1)]), root)
    assert layout.read_series(spark, root, ["B"]).count() == layout.read_series(spark, root, []).count() == 0
    layout.write_series(readings(spark, []), root)
    assert layout.read_series(spark, root).count() == 0
