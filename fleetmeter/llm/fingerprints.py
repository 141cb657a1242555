"""Document fingerprints: bottom-k sketches of word shingles, in plain column functions.

A fingerprint holds the ``k`` smallest hashes among a text's shingles (runs of five
words). Fingerprints of parts merge into that of the whole, and two of them estimate
how much the texts have in common, how much of one is in the other, and how many
distinct shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 128
SHINGLE = 5
_SEPARATORS = " \t\n\x0b\f\r"


def word_hashes(text: Column) -> Column:
    """A hash for each white-space separated word; none for a blank text."""
    trimmed = F.btrim(text, F.lit(_SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(trimmed, r"[ \t-\r]+"), lambda w: F.xxhash64(w)))


def fingerprint(hashes: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The smallest shingle hashes, in order. Fewer words than a shingle make one shingle."""
    places = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (shingle - 1), F.lit(1)))
    shingles = F.transform(places, lambda i: F.xxhash64(F.slice(hashes, i, shingle)))
    return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(
        F.slice(F.array_sort(F.array_distinct(shingles)), 1, size))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two parts taken together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of shingles common to both among those in either; 1 for two blank texts."""
    both = F.size(F.array_intersect(merged(a, b, size), F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        both / F.greatest(F.size(merged(a, b, size)), F.lit(1)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact for fewer than ``size``."""
    reach = (F.element_at(a, F.lit(size)).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(F.lit(size - 1.0) / reach)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of ``a``'s shingles that are in ``b`` too; 1 for a blank ``a``."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as a string: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``out``, which is replaced if it exists.

    Null and blank texts have an empty fingerprint. Any number of rows and other
    columns may be there; equal texts get equal fingerprints.
    """
    hashed = docs.withColumn("_words", word_hashes(F.coalesce(F.col(text), F.lit(""))))
    return hashed.withColumn(out, fingerprint(F.col("_words"), size)).drop("_words")
