"""Machine identities: linking serials through shared dealer-system serials.

``identity_groups`` finds the connected components of the graph that links each
serial with the dealer serials it was seen with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions import strip_ws
from fleetmeter.operators.components import connected_components
from fleetmeter.sources.work import stored

JUNK_DEALER_SERIALS = ("0",)


def identity_edges(ingested: DataFrame) -> DataFrame:
    df = ingested.where(
        F.col("serial").isNotNull() & (F.col("serial") != "")
        & F.col("dbs_serial").isNotNull() & (F.col("dbs_serial") != "")
        & ~F.col("dbs_serial").isin(list(JUNK_DEALER_SERIALS))
    )
    return df.select("serial", "dbs_serial").distinct()


def identity_groups(ingested: DataFrame) -> DataFrame:
    """Per serial: group_id (smallest serial of its component), serials, dbs_serials."""
    edges = stored(identity_edges(ingested), "serial-links")
    # Serials sort before dealer serials, so a component is named by its smallest serial.
    links = edges.select(F.concat(F.lit("0"), "serial").alias("a"), F.concat(F.lit("1"), "dbs_serial").alias("b"))
    groups = connected_components(links).select(
        F.startswith("node", F.lit("0")).alias("_serial"), F.substr("node", F.lit(2)).alias("serial"),
        F.substr("component", F.lit(2)).alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count_if("_serial").alias("serials"), F.count_if(~F.col("_serial")).alias("dbs_serials"))
    return groups.where("_serial").join(sizes, "group_id").select("serial", "group_id", "serials", "dbs_serials")


# Serial spellings: three letters and five digits, four letters and six digits, or a digit, two letters and five digits.
SERIAL = "[A-Z]{3}[0-9]{5}|[A-Z]{4}[0-9]{6}|[0-9][A-Z]{2}[0-9]{5}"
# What feeds put in front of a serial, in any order and number: a dealer-system zero, a loose-sample
# mark, junk punctuation.
VARIANT_PREFIXES = "LOS|0|[./]"


def canonical_serial(c: str) -> F.Column:
    """Canonical spelling of a serial: stripped, upper case, known prefixes removed.

    Prefixes are removed one by one, only until what remains is a well-formed serial, so a
    serial that itself begins like a prefix keeps it. Others stay as they are.
    """
    text = F.upper(strip_ws(c))
    found = F.regexp_extract(text, f"^(?:{VARIANT_PREFIXES})*?({SERIAL})$", 1)
    return F.when(found != "", found).otherwise(text)


def serial_variants(columns: dict[str, DataFrame]) -> DataFrame:
    """Map every serial spelling seen in each table to its canonical serial.

    ``columns`` maps a table name to a one-column frame of raw serial values.
    One row per (table, variant): canonical serial, rows, and whether the
    spelling differs from the canonical one.
    """
    parts = [df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("variant"))
             for name, df in columns.items()]
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    allv = allv.where(F.col("variant").isNotNull())
    grouped = allv.groupBy("table_name", "variant").agg(F.count(F.lit(1)).alias("rows"))
    return grouped.select(
        "table_name", "variant", canonical_serial("variant").alias("canonical_serial"), "rows",
    ).withColumn("is_variant", F.col("variant") != F.col("canonical_serial"))
