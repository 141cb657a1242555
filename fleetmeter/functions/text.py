"""Text predicates and cleaning with the semantics the source systems use.

Source-system text tests ignore letter case and trailing spaces but not
leading ones, and any test on a null fails. Cleaning strips Unicode white
space from both ends of a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, as a regex class that both Java regex and
# RE2 accept: tab through carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line and paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A plain decimal number: optional sign, digits with at most one decimal
# point, at least one digit.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def _norm(c: Column | str) -> Column:
    return F.upper(F.rtrim(_col(c)))


def text_is(c: Column | str, value: str) -> Column:
    """Equality ignoring case and trailing spaces; null when c is null."""
    return _norm(c) == F.lit(value.upper().rstrip(" "))


def text_in(c: Column | str, values: list[str] | tuple[str, ...]) -> Column:
    return _norm(c).isin([v.upper().rstrip(" ") for v in values])


def text_starts_with(c: Column | str, prefix: str) -> Column:
    """Prefix test ignoring case (leading characters are significant)."""
    return F.startswith(F.upper(_col(c)), F.lit(prefix.upper()))


def text_ends_with(c: Column | str, suffix: str) -> Column:
    """Suffix test ignoring case and trailing spaces."""
    return F.endswith(_norm(c), F.lit(suffix.upper()))


def is_blank(c: Column | str) -> Column:
    """True for a value made only of spaces (or empty); null for null."""
    return F.rtrim(_col(c)) == F.lit("")


def plain_number(c: Column | str, scale: int | None = None) -> Column:
    """Parse text as a plain decimal number after stripping white space.

    Returns a double, or null for anything that is not a plain number (such
    as 'N/A', '1234 hrs' or '1,234'). With ``scale`` the value is first
    rounded half away from zero to that many decimals, through an exact
    decimal. A number too long for that has no decimals that a double could hold.
    """
    t = strip_ws(c)
    parsed = t.try_cast("double")
    if scale is not None:
        parsed = F.coalesce(t.try_cast(f"decimal(38,{scale})").cast("double"), parsed)
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), parsed)
