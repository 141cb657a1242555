"""What more feeds, or later readings, change in the figures of each machine."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import finite_or_null, fractional_days, strip_ws, ts_lit
from fleetmeter.operators.identity import canonical_serial
from fleetmeter.sources.feeds import FEED_ORDER, feed_rank

PUBLISHED_DIGITS = 0.05  # differences up to this vanish in the one decimal that reports show


def consolidation_gain(staged: DataFrame) -> DataFrame:
    """Per machine, how many days newer its last reading is with all feeds than with the maintenance log alone.

    Feeds that spell a serial differently meet in its canonical form.
    """
    rows = staged.where(finite_or_null("smu").isNotNull() & (strip_ws("serial") != "")).select(
        canonical_serial("serial").alias("machine"), "feed", "reading_ts", feed_rank("feed").alias("rank"))
    seen = [F.max((F.col("feed") == name).cast("bigint")) for name in FEED_ORDER]
    newest = rows.groupBy("machine").agg(
        F.max(F.when(F.col("feed") == "pm", F.col("reading_ts"))).alias("pm_ts"),
        F.max(F.struct("reading_ts", (-F.col("rank")).alias("rank"), "feed")).alias("last"),
        sum(seen[1:], seen[0]).alias("feeds"))
    return newest.select("machine", "pm_ts", F.col("last.reading_ts").alias("last_ts"), F.col("last.feed").alias("last_feed"),
                         fractional_days("pm_ts", "last.reading_ts").alias("days_gained"), "feeds")


def usage_restatements(published: DataFrame, current: DataFrame, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Machines whose usage figures for ``as_of`` differ now from those published then, with their late readings.

    ``published`` and ``current`` are usage summaries, ``raw`` the readings as loaded.
    """
    figures = lambda df, name: df.select(
        "serial", F.col("annual_usage").alias(f"{name}_annual"), F.col("weighted_avg_usage").alias(f"{name}_score"))
    both = figures(published, "published").join(figures(current, "current"), "serial", "full")
    moved = lambda c: F.coalesce(F.abs(F.col(f"published_{c}") - F.col(f"current_{c}")) > PUBLISHED_DIGITS, F.lit(True))
    late = (raw.where((F.col("reading_ts") <= ts_lit(as_of)) & (F.col("loaded_at") > ts_lit(as_of)))
            .groupBy(strip_ws("serial").alias("serial")).agg(F.count(F.lit(1)).alias("late_readings")))
    return both.where(moved("annual") | moved("score")).join(late, "serial").select(
        "serial", "published_annual", "current_annual", "published_score", "current_score", "late_readings")


LOAD_GROUP = ("serial", "month")


def load_digests(load: DataFrame) -> DataFrame:
    """Number of rows and a digest of their content, for each machine and calendar month of a load.

    Digests add up row hashes, so the order of rows doesn't matter, those of a machine are sums
    over its months, and map-side partial sums keep the shuffle to a row per task and month.
    Kept beside a load, they let later ones be compared with it without reading it.
    """
    hashes = [F.xxhash64(F.lit(seed), *load.columns).cast("decimal(38,0)") for seed in (1, 2)]
    return load.groupBy("serial", F.trunc("reading_ts", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum(hashes[0]).alias("h1"), F.sum(hashes[1]).alias("h2"))


def differing_months(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Machines and months whose digests differ, found from the top down: first machines, then their months."""

    def differing(a: DataFrame, b: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        signed = lambda df, sign: df.select(*keys, *[(F.col(c) * sign).cast("decimal(38,0)").alias(c) for c in ("n", "h1", "h2")])
        sums = signed(a, 1).unionByName(signed(b, -1)).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("n", "h1", "h2")])
        return sums.where("n != 0 or h1 != 0 or h2 != 0").select(*keys)

    machines = differing(earlier, later, ("serial",)).withColumnRenamed("serial", "machine")
    theirs = [df.join(machines, F.col("serial").eqNullSafe(F.col("machine")), "left_semi") for df in (earlier, later)]
    return differing(*theirs, LOAD_GROUP)


def load_differences(earlier: DataFrame, later: DataFrame, earlier_digests: DataFrame | None = None) -> DataFrame:
    """Rows added, removed and changed between two loads, per machine and month that differs.

    A row is known by ingest_seq within its serial, as stored, and the month of its reading. Null
    equals null and NaN equals NaN. Digests tell which months differ; only their rows are compared.
    ``earlier_digests`` are those stored with the earlier load, if they were.
    """
    months = differing_months(load_digests(earlier) if earlier_digests is None else earlier_digests, load_digests(later))
    months = months.select(*[F.col(c).alias(f"in_{c}") for c in LOAD_GROUP])
    content = F.struct(*[c for c in later.columns if c not in ("serial", "ingest_seq")])

    def rows(load: DataFrame, side: str) -> DataFrame:
        dated = load.select("serial", F.trunc("reading_ts", "month").alias("month"), "ingest_seq", content.alias("row"), F.lit(side).alias("side"))
        same = [F.col(c).eqNullSafe(F.col(f"in_{c}")) for c in LOAD_GROUP]
        return dated.join(months, same[0] & same[1], "left_semi")

    sides = {s: F.when(F.col("side") == s, F.col("row")) for s in ("a", "b")}
    both = rows(earlier, "a").unionByName(rows(later, "b")).groupBy(*LOAD_GROUP, "ingest_seq").agg(
        *[f(row).alias(f"{name}_{s}") for s, row in sides.items() for name, f in (("low", F.min), ("high", F.max))])
    before, after = F.col("low_a").isNotNull(), F.col("low_b").isNotNull()
    same = F.col("low_a").eqNullSafe(F.col("low_b")) & F.col("high_a").eqNullSafe(F.col("high_b"))
    counts = both.groupBy(*LOAD_GROUP).agg(
        F.count_if(after & ~before).alias("added"), F.count_if(before & ~after).alias("removed"), F.count_if(before & after & ~same).alias("changed"))
    return counts.where("added + removed + changed > 0")
