"""Text rendering of values for row digests.

Digests join the text of each value with no separator. Numbers use the
shortest text that reads back to the same double, in the common convention:
fixed notation for magnitudes in [1e-4, 1e16), whole numbers ending in '.0',
exponent form like '1e-05' or '1.5e+16' outside that range, and 'nan' for a
missing number. Missing text is 'None'. Timestamps are 'YYYY-MM-DD HH:MM:SS'
with '.ffffff' only when there are microseconds.

Everything is built from Spark SQL expressions. Doubles are rendered in a few
projection steps (``with_rendered``), each of small expressions, so generated
code stays compact and no step is evaluated twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INF = float("inf")


def _digits(mant: Column) -> Column:
    """Significant digits of a mantissa text, without point and trailing zeros."""
    raw = F.regexp_replace(F.replace(mant, F.lit("."), F.lit("")), "0+$", "")
    return F.when(raw == "", F.lit("0")).otherwise(raw)


def _layout(d: Column, e: Column) -> Column:
    """Python-style text of digits ``d`` times 10**e, e being the first digit's exponent."""
    frac = F.substring(d, e + 2, 1000)
    fixed_pos = F.concat(F.rpad(d, e + 1, "0"), F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    fixed_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), d)
    sci_mant = F.when(F.length(d) == 1, d).otherwise(F.concat(F.substring(d, 1, 1), F.lit("."), F.substring(d, 2, 1000)))
    exp_digits = F.when(F.abs(e) < 10, F.concat(F.lit("0"), F.abs(e).cast("string"))).otherwise(F.abs(e).cast("string"))
    sci = F.concat(sci_mant, F.lit("e"), F.when(e < 0, F.lit("-")).otherwise(F.lit("+")), exp_digits)
    return F.when((e >= 16) | (e < -4), sci).when(e >= 0, fixed_pos).otherwise(fixed_neg)


def _render_doubles(df: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """Add the rendering of each double column, in small projection steps.

    Spark's cast to string gives the shortest digits in Java's notation
    (``1.2345E16``) for all but rare values, where the JVM prints a digit or
    two too many. When the cast shows more than 15 significant digits, or one
    digit fewer would read back to the same double, the digits are found by
    trying ``%.{p}e`` formats for p = 0..16 and keeping the first that reads
    back to the same double.
    """
    tmp = [f"_r{i}" for i in range(len(columns))]
    out = df.select("*", *[F.col(c).cast("string").alias(f"{t}_s") for c, t in zip(columns, tmp)])
    step = []
    for c, t in zip(columns, tmp):
        body = F.regexp_replace(F.col(f"{t}_s"), "^-", "")
        step += [body.alias(f"{t}_b"), F.startswith(F.col(f"{t}_s"), F.lit("-")).alias(f"{t}_neg")]
    out = out.select("*", *step)
    step = []
    for c, t in zip(columns, tmp):
        b = F.col(f"{t}_b")
        mant_text = F.regexp_replace(b, "E.*$", "")
        sig = F.length(F.regexp_replace(F.regexp_replace(F.replace(mant_text, F.lit("."), F.lit("")), "^0+", ""), "0+$", ""))
        step.append(sig.alias(f"{t}_sig"))
    out = out.select("*", *step)
    step = []
    for c, t in zip(columns, tmp):
        x, sig = F.col(c), F.col(f"{t}_sig")
        shorter = F.expr(f"format_string(concat('%.', cast({t}_sig - 2 as string), 'e'), `{c}`)")
        ok = (F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(_INF)), F.lit(True))
              .when(sig > 15, F.lit(False))
              .when(sig <= 1, F.lit(True))
              .otherwise(shorter.cast("double") != x))
        step.append(ok.alias(f"{t}_ok"))
    out = out.select("*", *step)
    step = []
    for c, t in zip(columns, tmp):
        tries = [F.expr(f"case when cast(format_string('%.{p}e', `{c}`) as double) = `{c}` "
                        f"then format_string('%.{p}e', `{c}`) end") for p in range(17)]
        step.append(F.when(~F.col(f"{t}_ok"), F.coalesce(*tries)).alias(f"{t}_f"))
    out = out.select("*", *step)
    step = []
    for c, t in zip(columns, tmp):
        ok, b, f = F.col(f"{t}_ok"), F.col(f"{t}_b"), F.col(f"{t}_f")
        mant = F.when(ok, F.regexp_extract(b, r"^([0-9.]+)E", 1)).otherwise(F.regexp_extract(f, r"^-?([0-9.]+)e", 1))
        e = F.when(ok, F.regexp_extract(b, r"E(-?[0-9]+)$", 1)).otherwise(F.regexp_extract(f, r"e([+-][0-9]+)$", 1))
        step += [_digits(mant).alias(f"{t}_d"), e.try_cast("int").alias(f"{t}_e"),
                 (ok & (F.instr(b, "E") == 0)).alias(f"{t}_fixed")]
    out = out.select("*", *step)
    finals = []
    for c, t in zip(columns, tmp):
        x = F.col(c)
        sign = F.when(F.col(f"{t}_neg"), F.lit("-")).otherwise(F.lit(""))
        txt = (F.when(x.isNull() | F.isnan(x), F.lit("nan"))
               .when(x == F.lit(_INF), F.lit("inf"))
               .when(x == F.lit(-_INF), F.lit("-inf"))
               .when(F.col(f"{t}_fixed"), F.col(f"{t}_s"))
               .otherwise(F.concat(sign, _layout(F.col(f"{t}_d"), F.col(f"{t}_e")))))
        finals.append(txt.alias(prefix + c))
    out = out.select("*", *finals)
    temp = [f"{t}_{s}" for t in tmp for s in ("s", "b", "neg", "sig", "ok", "f", "d", "e", "fixed")]
    return out.drop(*temp)


def render_timestamp(name: str, null_text: str = "None") -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' when there are microseconds.

    Built from the zone-less value itself (its text and its microsecond
    count), so no session time zone or daylight-saving gap takes part.
    """
    c = F.col(name).cast("timestamp_ntz")
    base = F.substring(c.cast("string"), 1, 19)
    micros = F.pmod(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c),
                    F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.coalesce(F.concat(base, fraction), F.lit(null_text))


def with_rendered(df: DataFrame, columns: list[str] | tuple[str, ...], prefix: str = "_txt_") -> tuple[DataFrame, list[str]]:
    """Add ``prefix + c`` holding the digest text of each column c; returns the frame and the new names."""
    types = dict(df.dtypes)
    doubles = [c for c in columns if types[c] in ("double", "float")]
    out = _render_doubles(df, doubles, prefix) if doubles else df
    finals = []
    for c in columns:
        t = types[c]
        if t in ("double", "float"):
            continue
        if t.startswith("timestamp"):
            finals.append(render_timestamp(c).alias(prefix + c))
        elif t in ("bigint", "int", "smallint", "tinyint", "boolean"):
            finals.append(F.coalesce(F.col(c).cast("string"), F.lit("None")).alias(prefix + c))
        else:
            finals.append(F.coalesce(F.col(c), F.lit("None")).alias(prefix + c))
    if finals:
        out = out.select("*", *finals)
    return out, [prefix + c for c in columns]


def render_double(df: DataFrame, name: str, alias: str = "text") -> DataFrame:
    """``df`` with one more column ``alias``: the rendering of double column ``name``."""
    out, names = with_rendered(df, [name])
    return out.withColumnRenamed(names[0], alias)
