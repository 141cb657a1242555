"""Streaming jobs: several batches, a restart in the middle, and the batch result at the end."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetmeter.operators.dedupe import dedupe_readings
from fleetmeter.operators.ingest import ingest_readings
from fleetmeter.operators.usage import latest_reading, usage_summary
from fleetmeter.schema import READING, USAGE_SUMMARY
from fleetmeter.sources.tables import read_readings, table_location
from fleetmeter.streaming import landing, readings
from support import compare_frames, data_dir


def _split_by_loaded_at(spark, src, folder, parts=4):
    """Write the table as ``parts`` files by loaded_at range (in landing order)."""
    raw = read_readings(spark, table_location(src, "meter_readings"))
    # a small test table: one global ordering is fine here
    ranked = raw.withColumn("_q", F.ntile(parts).over(Window.orderBy("loaded_at", "ingest_seq")))
    paths = []
    for q in range(1, parts + 1):
        p = os.path.join(folder, f"part{q}")
        ranked.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(p)
        paths.append(p)
    return raw, paths


def _run(spark, stage_dir, handler, ckpt):
    stream = landing.reading_stream(spark, stage_dir + "/*", max_files_per_trigger=1)
    landing.run_stream(stream, handler, ckpt).awaitTermination()


def _stage(paths, upto, stage_dir):
    os.makedirs(stage_dir, exist_ok=True)
    for p in paths[:upto]:
        link = os.path.join(stage_dir, os.path.basename(p))
        if not os.path.exists(link):
            os.symlink(p, link)


def test_stream_ingest_survives_restart(spark, tmp_path):
    raw, paths = _split_by_loaded_at(spark, data_dir("sf0.001"), str(tmp_path / "src"))
    stage, out = str(tmp_path / "stage"), str(tmp_path / "out")
    handler = readings.ingest_handler(out + "/groups")
    _stage(paths, 2, stage)
    _run(spark, stage, handler, out + "/_ck")
    _stage(paths, 4, stage)
    _run(spark, stage, handler, out + "/_ck")
    _run(spark, stage, handler, out + "/_ck")  # nothing new: no change
    got = readings.ingested_table(spark, out + "/groups").toPandas()
    want = ingest_readings(raw).toPandas()
    assert compare_frames(got, want) == []


def _reading(seq, day, serial="A ", smu=1.0, source="PM"):
    return seq, serial, None, datetime(2024, 1, 1) + timedelta(days=day), smu, "H", source


def _batch(spark, *rows):
    return spark.createDataFrame(list(rows), READING)


def _stored(spark, root):
    return sorted((r.ingest_seq, r.serial, r.smu) for r in readings.ingested_table(spark, root).collect())


def test_repeats_are_suppressed_from_their_own_month_alone(spark, tmp_path, monkeypatch):
    root, read = str(tmp_path / "t"), []
    rows = readings._rows
    monkeypatch.setattr(readings, "_rows", lambda spark, folders: read.append(folders) or rows(spark, folders))
    readings.add_batch(_batch(spark, *[_reading(i, 31 * i) for i in range(10)], _reading(50, 0, "A")), 0, root)
    read.clear()
    late = _batch(spark, _reading(90, 0), _reading(91, 0, smu=float("nan")), _reading(92, 0, smu=float("inf")), _reading(93, 0, smu=-0.0), _reading(94, 0, smu=0.0))
    readings.add_batch(late, 1, root)
    assert len(read[0]) == 1  # one of the ten months
    want = [(i, "A", 1.0) for i in range(10)] + [(50, "A", 1.0), (91, "A", None), (93, "A", 0.0)]
    assert _stored(spark, root) == want
    readings.add_batch(_batch(spark, _reading(95, 0, "B")), 1, root)  # a replay of a batch in effect
    assert _stored(spark, root) == want
    with pytest.raises(RuntimeError):
        readings.add_batch(late, 7, root)


def test_an_earlier_arrival_replaces_the_stored_row(spark, tmp_path):
    root = str(tmp_path / "t")
    readings.add_batch(_batch(spark, _reading(5, 0), _reading(6, 1), _reading(7, 40)), 0, root)
    readings.add_batch(_batch(spark, _reading(2, 0), _reading(8, 2)), 1, root)
    readings.add_batch(_batch(spark, _reading(5, 0)).where("false"), 2, root)
    rows = spark.read.schema(readings.STORED).parquet(*[f for m in readings._folders(spark, root, 2).values() for f, _ in m])
    assert _stored(spark, root) == [(2, "A", 1.0), (6, "A", 1.0), (7, "A", 1.0), (8, "A", 1.0)] and rows.count() == 4


def test_small_folders_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(readings, "MERGED", 3)
    root = str(tmp_path / "t")
    for n in range(10):
        readings.add_batch(_batch(spark, _reading(n, 0, smu=float(n)), _reading(100 + n, 0, smu=0.0)), n, root)
    assert [level for _, level in next(iter(readings._folders(spark, root, 9).values()))] == [2, 0]
    assert _stored(spark, root) == [(n, "A", float(n)) for n in range(10)]


def test_stream_latest_and_usage_refresh_survive_restart(spark, tmp_path):
    raw, paths = _split_by_loaded_at(spark, data_dir("sf0.001"), str(tmp_path / "src"))
    stage, out = str(tmp_path / "stage"), str(tmp_path / "out")

    def latest(rows):
        return latest_reading(dedupe_readings(ingest_readings(rows)))

    def summary(rows):
        return usage_summary(ingest_readings(rows)).select(*USAGE_SUMMARY.fieldNames())

    h1 = landing.refresh_handler(out + "/l_landed", out + "/latest", latest)
    h2 = landing.refresh_handler(out + "/s_landed", out + "/summary", summary)
    for upto in (1, 3, 4):
        _stage(paths, upto, stage)
        _run(spark, stage, h1, out + "/_ck1")
        _run(spark, stage, h2, out + "/_ck2")
    from fleetmeter.sources.sinks import read_current

    assert compare_frames(read_current(spark, out + "/latest").toPandas(), latest(raw).toPandas()) == []
    assert compare_frames(read_current(spark, out + "/summary").toPandas(), summary(raw).toPandas()) == []


def test_rollback_alerts_over_batches_match_brute_force(spark, tmp_path):
    from fleetmeter.plans.sqltext import sql_text
    from support import duck

    raw, paths = _split_by_loaded_at(spark, data_dir("sf0.001"), str(tmp_path / "src"))
    stage, out = str(tmp_path / "stage"), str(tmp_path / "out")
    handler = landing.alert_handler(out + "/landed", out + "/alerts")
    for upto in (2, 4):
        _stage(paths, upto, stage)
        _run(spark, stage, handler, out + "/_ck")
    got = landing.alerts_table(spark, out + "/alerts").toPandas()
    want = duck(data_dir("sf0.001")).execute(sql_text("stream_rollback_alerts")).df()
    assert len(want) > 0
    assert compare_frames(got, want) == []
