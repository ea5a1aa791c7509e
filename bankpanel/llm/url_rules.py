"""Allow and block rules for web addresses.

A rule names a host and a path prefix.  It fits the host and all its subdomains when
the address's path starts with the rule's path.  Each distinct address is expanded into
host suffixes and path prefixes, the expressions meet the rules on the first bytes of a
digest, and the full digest confirms the match before the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hexadecimal digits of the digest on which addresses and rules are joined.
PREFIX_DIGITS = 8


def host_and_path(url):
    """The host (A-Z lower-cased) and the path of an address; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3))
    host = F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*(/[^?#]*)?", 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def _digest(text):
    return F.sha2(text, 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: its id, host, path, the rule that decided, and the verdict.

    ``rules`` has the columns host, path and verdict.  The longest fitting rule wins; of
    equally long ones the one with the longer host, then a block.  Addresses that no rule
    fits get a null rule and the ``default`` verdict.  Null addresses and those without
    ``://`` have an empty host and path.  Rules with a null part are ignored; repeated
    pages each keep their row; further columns of ``pages`` are not looked at.
    """
    host, path = host_and_path(F.col("__url"))
    rows = pages.select(F.col(id_col).alias("__id"), F.col(url_col).cast("string").alias("__url")).select(
        "__id", host.alias("host"), path.alias("path")
    )
    # The part of a rule's path up to its last slash is what an address can be joined on.
    folder = F.regexp_extract("rule_path", r"(?s)^(?:.*/)?", 0)
    known = (
        rules.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
        .dropna()
        .distinct()
        .withColumn("key", F.substring(_digest(F.concat("rule_host", folder)), 1, PREFIX_DIGITS))
        .withColumn("digest", _digest(F.concat("rule_host", "rule_path")))
        .withColumn("depth", F.length(folder) - F.length(F.replace(folder, F.lit("/"))))
        .withColumn("labels", F.size(F.split("rule_host", r"\.")))
    )
    deepest = known.agg(F.max("labels"), F.max("depth")).first()
    labels, depth = deepest[0] or 1, deepest[1] or 0

    # Addresses are expanded no further than the longest rules reach.
    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.concat_ws(".", F.slice(parts, -n, n)),
    )
    slashes = F.length("path") - F.length(F.replace(F.col("path"), F.lit("/")))
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(slashes, F.lit(depth))),
        lambda n: F.when(n == 0, F.lit("")).otherwise(
            F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/"))
        ),
    )
    expressions = F.flatten(
        F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.struct(
            s.alias("suffix"), F.substring(_digest(F.concat(s, p)), 1, PREFIX_DIGITS).alias("key"))))
    )
    best = (
        rows.select("host", "path").distinct()
        .select("host", "path", F.explode(expressions).alias("e"))
        .select("host", "path", "e.suffix", "e.key")
        .join(known, "key")
        .where(_digest(F.concat("suffix", F.expr("substr(path, 1, length(rule_path))"))) == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(
            F.length(F.concat("rule_host", "rule_path")).alias("size"),
            F.length("rule_host").alias("host_size"),
            F.col("rule_verdict").alias("verdict"),
            F.concat("rule_host", "rule_path").alias("rule"),
        )).alias("best"))
    )
    return rows.join(best, ["host", "path"], "left").select(
        F.col("__id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
