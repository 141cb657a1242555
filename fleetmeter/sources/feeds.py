"""Extraction of the four source feeds into the common reading shape.

Each feed is described once as an ordered list of keep rules plus a column
mapping. The extraction (``extract``) keeps rows passing every rule; the
rejection report (``rejections``) counts each raw row under the first rule it
fails. Text tests follow the source systems: letter case and trailing spaces
are ignored, leading characters are not, and a test on a null fails.

All rules are plain column predicates on the raw scan, so Catalyst pushes the
date range and null checks down into the Parquet or JDBC source.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import (
    is_blank,
    one_year_before,
    plain_number,
    strip_ws,
    text_ends_with,
    text_in,
    text_is,
    text_starts_with,
    ts_lit,
)
from fleetmeter.schema import READING_COLUMNS, READING_VALUE_COLUMNS

FEED_ORDER = ("pm", "samples", "inspections", "daily")
FEED_TABLES = {"pm": "pm_usage", "samples": "sos_samples", "inspections": "inspections", "daily": "daily_reports"}

# Entry-source codes of the PM log that mark readings not to be used.
PM_EXCLUDED_CODES = ("D", "V")
# Prefixes of PM serials that mark junk entries.
PM_JUNK_PREFIXES = (".", "/", "00")


@dataclass(frozen=True)
class Feed:
    name: str
    table: str
    rules: tuple[tuple[str, Callable[[datetime], Column]], ...]
    mapping: Callable[[], list[Column]]
    distinct: bool


def _in_trailing_year(c: str) -> Callable[[datetime], Column]:
    def rule(as_of: datetime) -> Column:
        return F.col(c).between(ts_lit(one_year_before(as_of)), ts_lit(as_of))
    return rule


def _pm_serial_ok(_: datetime) -> Column:
    sn = F.col("eqmfsn")
    ok = ~is_blank(sn)
    for p in PM_JUNK_PREFIXES:
        ok = ok & ~F.startswith(sn, F.lit(p))
    return ok


def _pm_mapping(keep_codes: bool = False) -> Callable[[], list[Column]]:
    def mapping() -> list[Column]:
        sn = F.col("eqmfsn")
        strip_zero = text_is("eqmfcd", "AA") & F.startswith(sn, F.lit("0")) & (F.length(F.rtrim(sn)) == 9)
        return [
            F.col("ingest_seq"),
            F.when(strip_zero, F.right(F.rtrim(sn), F.lit(8))).otherwise(sn).alias("serial"),
            sn.alias("dbs_serial"),
            F.col("usgda8").alias("reading_ts"),
            F.col("cursmu").alias("smu"),
            F.col("usgcde").alias("smu_unit"),
            F.when(is_blank("insccd"), F.lit("Pm")).otherwise(F.col("insccd")).alias("source"),
        ]
    return mapping


def _dealer_serial(maker_col: str, maker: str, serial_col: str) -> Column:
    sn = F.col(serial_col)
    return F.when(text_is(maker_col, maker), F.concat(F.lit("0"), F.coalesce(sn, F.lit("")))).otherwise(sn)


def _samples_mapping(scale: int | None = 2) -> Callable[[], list[Column]]:
    def mapping() -> list[Column]:
        return [
            F.col("ingest_seq"),
            F.col("serialnumber").alias("serial"),
            F.col("dbsserialnumber").alias("dbs_serial"),
            F.col("sampleddate").alias("reading_ts"),
            plain_number("meterreading", scale).alias("smu"),
            F.col("sample_meter_units").alias("smu_unit"),
            F.lit("So").alias("source"),
        ]
    return mapping


def _inspections_mapping() -> list[Column]:
    return [
        F.col("ingest_seq"),
        F.col("serialnumber").alias("serial"),
        _dealer_serial("manufacturer", "CATERPILLAR", "serialnumber").alias("dbs_serial"),
        F.col("dateopened").alias("reading_ts"),
        F.col("smu"),
        F.lit("H").alias("smu_unit"),
        F.lit("Ci").alias("source"),
    ]


def _daily_mapping() -> list[Column]:
    return [
        F.col("ingest_seq"),
        F.col("serial_number").alias("serial"),
        _dealer_serial("make", "CAT", "serial_number").alias("dbs_serial"),
        F.col("smu_reported_time").alias("reading_ts"),
        F.col("smu_value").alias("smu"),
        F.lit("H").alias("smu_unit"),
        F.lit("Bd").alias("source"),
    ]


def pm_feed(exclude_codes: tuple[str, ...] = PM_EXCLUDED_CODES) -> Feed:
    rules = [
        ("unit", lambda _: text_is("usgcde", "H")),
        ("serial", _pm_serial_ok),
        ("placeholder", lambda _: F.col("ltdsmu") != F.lit(1.0)),
    ]
    if exclude_codes:
        rules.append(("code", lambda _: ~text_in("insccd", list(exclude_codes))))
    rules.append(("date", _in_trailing_year("usgda8")))
    return Feed("pm", "pm_usage", tuple(rules), _pm_mapping(), distinct=False)


def samples_feed(scale: int | None = 2) -> Feed:
    rules = (
        ("test", lambda _: text_starts_with("testlist", "ENG")),
        ("unit", lambda _: text_is("sample_meter_units", "H")),
        ("serial", lambda _: ~text_starts_with("serialnumber", "LOS")),
        ("reading", lambda _: ~is_blank("meterreading")),
        ("rear", lambda _: ~text_ends_with("description", "REAR")),
        ("date", _in_trailing_year("sampleddate")),
    )
    return Feed("samples", "sos_samples", rules, _samples_mapping(scale), distinct=True)


def inspections_feed() -> Feed:
    rules = (
        ("unit", lambda _: text_is("smutype", "Hours")),
        ("placeholder", lambda _: F.col("smu") != F.lit(1.0)),
        ("date", _in_trailing_year("dateopened")),
    )
    return Feed("inspections", "inspections", rules, _inspections_mapping, distinct=False)


def daily_feed() -> Feed:
    rules = (
        ("unit", lambda _: text_is("smu_unit", "Hours")),
        ("date", _in_trailing_year("smu_reported_time")),
    )
    return Feed("daily", "daily_reports", rules, _daily_mapping, distinct=True)


FEEDS: dict[str, Callable[[], Feed]] = {
    "pm": pm_feed,
    "samples": samples_feed,
    "inspections": inspections_feed,
    "daily": daily_feed,
}


def _passes(feed: Feed, as_of: datetime) -> Column:
    cond = F.lit(True)
    for _, rule in feed.rules:
        cond = cond & F.coalesce(rule(as_of), F.lit(False))
    return cond


def collapse_repeats(df: DataFrame) -> DataFrame:
    """Rows equal in the six reading columns become one with the smallest ingest_seq."""
    return df.groupBy(*READING_VALUE_COLUMNS).agg(F.min("ingest_seq").alias("ingest_seq")).select(*READING_COLUMNS)


def extract(raw: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Rows of ``raw`` that pass every rule of ``feed``, in the reading shape."""
    mapped = raw.where(_passes(feed, as_of)).select(*feed.mapping())
    return collapse_repeats(mapped) if feed.distinct else mapped


def rejections(raw: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Rows per (feed, rule): each raw row under the first rule it fails, or kept.

    Feeds that collapse repeats also report the rows the collapse removes as
    ``duplicate``. Every rule appears, with zero counts included. One pass:
    rows passing every rule are grouped by their reading values (the others
    by rule only), and the group counts give kept and duplicate rows.
    """
    outcome = F.lit("kept")
    for name, rule in reversed(feed.rules):
        outcome = F.when(~F.coalesce(rule(as_of), F.lit(False)), F.lit(name)).otherwise(outcome)
    labelled = raw.select(outcome.alias("rule"), *feed.mapping())
    names = [n for n, _ in feed.rules]
    if feed.distinct:
        kept = F.col("rule") == "kept"
        keyed = labelled.select("rule", *[F.when(kept, F.col(c)).alias(c) for c in READING_VALUE_COLUMNS],
                                kept.alias("_kept"))
        groups = keyed.groupBy("rule", "_kept", *READING_VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
        per_rule = groups.groupBy("rule").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"))
        counts = per_rule.select(F.explode(F.array(
            F.struct(F.col("rule"), F.when(F.col("rule") == "kept", F.col("groups")).otherwise(F.col("rows")).alias("rows")),
            F.struct(F.lit("duplicate").alias("rule"),
                     F.when(F.col("rule") == "kept", F.col("rows") - F.col("groups")).otherwise(F.lit(0)).alias("rows")),
        )).alias("r")).select("r.*").groupBy("rule").agg(F.sum("rows").alias("rows"))
        names = names + ["duplicate"]
    else:
        counts = labelled.groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))
    spark = raw.sparkSession
    all_rules = spark.createDataFrame([(r,) for r in names + ["kept"]], "rule string")
    return (all_rules.join(F.broadcast(counts), "rule", "left")
            .select(F.lit(feed.name).alias("feed"), "rule", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def rejected_meter_text(raw_samples: DataFrame, as_of: datetime) -> DataFrame:
    """Sample rows passing every keep rule whose typed meter reading is not a number."""
    feed = samples_feed()
    kept = raw_samples.where(_passes(feed, as_of))
    return kept.where(plain_number("meterreading").isNull()).select(
        "ingest_seq", "serialnumber", "sampleddate", "meterreading"
    )


def stage_union(feeds: dict[str, DataFrame]) -> DataFrame:
    """Bag union of extracted feeds with a ``feed`` column, in the listed feed order."""
    parts = [feeds[name].select(F.lit(name).alias("feed"), *READING_COLUMNS) for name in FEED_ORDER if name in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_rank(feed_col: Column | str = "feed") -> Column:
    """Position of a feed in the staging order (pm, samples, inspections, daily)."""
    c = F.col(feed_col) if isinstance(feed_col, str) else feed_col
    rank = F.lit(len(FEED_ORDER))
    for i, name in reversed(list(enumerate(FEED_ORDER))):
        rank = F.when(c == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


def trimmed(df: DataFrame) -> DataFrame:
    """Strip white space from the text columns of a reading-shaped frame."""
    return df.select(*[strip_ws(c).alias(c) if c in ("serial", "dbs_serial", "smu_unit", "source") else F.col(c)
                       for c in df.columns])
