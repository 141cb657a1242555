"""Row digests for change detection between loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions.render import with_rendered

HASHED_READING_COLUMNS = ("serial", "dbs_serial", "reading_ts", "smu", "smu_unit", "source")


def add_digest(df: DataFrame, columns: list[str] | tuple[str, ...], name: str = "hash",
               algorithm: str = "sha256") -> DataFrame:
    """Add ``name``: lower-case hex digest of the values of ``columns`` joined with no separator."""
    rendered, texts = with_rendered(df, columns)
    text = F.concat(*[F.col(t) for t in texts])
    if algorithm == "sha256":
        digest = F.sha2(text, 256)
    elif algorithm == "md5":
        digest = F.md5(text)
    else:
        raise ValueError(f"unknown digest algorithm {algorithm}")
    return rendered.withColumn(name, digest).drop(*texts)


def fingerprint_rows(ingested: DataFrame, algorithm: str = "sha256") -> DataFrame:
    """ingest_seq and the digest of the six reading values of each row."""
    return add_digest(ingested, HASHED_READING_COLUMNS, "row_hash", algorithm).select("ingest_seq", "row_hash")
