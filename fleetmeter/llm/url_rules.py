"""Allow and block rules for web addresses, by host and path.

A rule such as ``example.net/en/`` fits its host, all subdomains, and every path that
begins with the rule's. Each address is expanded into the host suffixes and path
prefixes that a rule could name, as deep and as long as the rules themselves go. These are joined with the rules on a short prefix of
their digests, so the join key is one integer however long the lists are; the full
digests then confirm a match, and the longest rule that fits decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules from (verdict, text) pairs; a text is a host and a path that ends with a slash."""
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK) or rule.startswith("/") or not rule.endswith("/"):
            raise ValueError(f"not a rule: {verdict} {rule}")
    return spark.createDataFrame(rules, "verdict string, rule string")


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to a slash, question mark or hash, A-Z in lower case.

    Path: from there up to a question mark or hash. Both are empty where there is no ``://``.
    """
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def _suffixes(host: str, depth: int) -> Column:
    """The host's last label, its last two, and so on up to ``depth``."""
    labels = F.split(F.substring_index(F.col(host), ".", -depth), r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _prefixes(path: str, depth: int) -> Column:
    """The path up to and with each of its first ``depth`` slashes."""
    steps = F.split(F.col(path), "/", depth + 1)
    n = F.size(steps) - 1
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                                     lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/"))))


def _reach(rules: DataFrame) -> tuple[int, int, int]:
    """Most labels in a rule's host, most slashes in its path, and the longest rule's length."""
    count = lambda text, part: F.max(F.length(text) - F.length(F.replace(text, F.lit(part))))
    host = F.substring_index("rule", "/", 1)
    labels, slashes, longest = rules.agg(count(host, "."), count(F.col("rule"), "/"), F.max(F.length("rule"))).first()
    return (labels or 0) + 1, slashes or 1, longest or 0


def _keys(expression: str) -> tuple[Column, Column]:
    digest = F.sha2(F.col(expression), 256)
    return digest.alias("_digest"), F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").alias("_short")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """page_id, host, path, ``rule`` (null where none fits) and ``verdict`` of each page's url.

    The longest rule wins; of equally long ones the one with the longer host, then
    block. Where none fits the verdict is ``default``. A null url has an empty host and
    path. page_id must be unique; other columns are ignored.
    """
    host, path = host_and_path("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels, slashes, longest = _reach(rules)
    expanded = (urls.where(F.contains("path", F.lit("/")))
                .select("page_id", F.explode(_suffixes("host", labels)).alias("_suffix"), F.left("path", F.lit(longest)).alias("path"))
                .where(F.length("_suffix") < longest)
                .select("page_id", "_suffix", F.explode(_prefixes("path", slashes)).alias("_prefix"))
                .select("page_id", F.concat("_suffix", "_prefix").alias("_expression"))
                .select("page_id", *_keys("_expression")))
    host_length = F.instr("rule", "/")
    listed = rules.select("rule", "verdict", F.length("rule").alias("_length"), host_length.alias("_host"), *_keys("rule"))
    best = (expanded.join(listed, ["_short", "_digest"])
            .groupBy("page_id").agg(F.max(F.struct("_length", "_host", "verdict", "rule")).alias("_best")))
    return urls.join(best, "page_id", "left").select(
        "page_id", "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
