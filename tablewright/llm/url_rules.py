"""Allow and block rules for URLs, matched by a sorted sweep.

A rule names a host, which stands for all its subdomains, and the start of a path.
With the host's labels reversed, a rule is the prefix of the keys it fits: an interval of
the sort order, and intervals of different rules are nested or apart.  Reading keys in
order, the rules begun and not yet ended form a stack, one per level of nesting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.tables import written

# Sorts before every character of a host or path, so that a host's own paths come before its subdomains.
HOST_END = "\x01"


def url_host(url: Column) -> Column:
    """Lower-cased (A-Z) text after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_key(labels: Column, path: Column) -> Column:
    """Canonical key: the host's labels from last to first, then the path."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit(HOST_END), path)


def nested_rules(rules: DataFrame) -> DataFrame:
    """Distinct rules with ``key``, ``text`` and ``level``: how many rules' keys begin theirs, itself included.

    Of rules for the same host and path, one that blocks wins.
    """
    host = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rules = rules.where("host is not null and verdict is not null").select(host.alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    keys = rules.select(rule_key(F.split("host", r"\."), F.col("path")).alias("key"), F.concat("host", "path").alias("text"), "verdict")
    starts = F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring(F.col("key"), F.lit(1), n))
    above = keys.select(F.col("key").alias("of"), F.explode(starts).alias("key")).join(keys.select("key"), "key")
    return keys.join(above.groupBy(F.col("of").alias("key")).agg(F.count("*").alias("level")), "key")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow", sweep_rows: int = 10_000) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule fits its host and
    all subdomains if the url's path starts with the rule's; the longest host and path
    together win, then the longer host.  Without a fitting rule, ``rule`` is null and
    ``verdict`` is ``default``.  A null url or one without ``://`` has empty host and
    path.  Every row is returned with its columns, those of the same names replaced.

    Each distinct host and path is judged once, in sweeps of about ``sweep_rows`` of them
    that all read the rules, so a host that holds most pages is spread like any other.
    """
    pages = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).drop("rule", "verdict")
    places = pages.select("host", "path").distinct()
    ranked = nested_rules(rules)
    levels, sweeps = ranked.agg(F.max("level")).first()[0], places.count() // sweep_rows + 1
    if levels is None:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    labels = F.split("host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.slice(labels, n, F.size(labels)))
    sweep = F.pmod(F.xxhash64("host", "path"), F.lit(sweeps))
    asked = places.select("host", "path", sweep.alias("sweep"), F.explode(tails).alias("tail"))
    asked = asked.select("sweep", rule_key(F.col("tail"), F.col("path")).alias("key"), "host", "path")
    begun = ranked.select(
        F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1)).cast("array<long>")).alias("sweep"), "key", F.struct("key", "text", "verdict", "level").alias("begun")
    )
    order = Window.partitionBy("sweep").orderBy("key", F.col("begun").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    stack = F.array(*(F.last(F.when(F.col("begun.level") == n + 1, F.col("begun")), ignorenulls=True).over(order) for n in range(levels)))
    swept = asked.unionByName(begun, allowMissingColumns=True).withColumn("stack", stack).where("begun is null")
    # A rule has ended where keys no longer begin with its own; null entries were never begun.
    inner = F.get(F.reverse(F.filter("stack", lambda rule: F.coalesce(F.startswith(F.col("key"), rule["key"]), F.lit(False)))), F.lit(0))
    fit = F.when(inner.isNotNull(), F.struct(F.length(inner["text"]), F.length("key"), inner["text"].alias("rule"), inner["verdict"].alias("verdict")))
    judged = swept.select("host", "path", fit.alias("fit")).groupBy("host", "path").agg(F.max("fit").alias("fit"))
    judged = judged.select("host", "path", "fit.rule", F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))
    # Read from files, one side of the join can be repeated, so that the pages of one url are split among tasks.
    judged = written(judged, "judged-urls")
    return pages.join(judged, ["host", "path"]).select(*pages.columns, "rule", "verdict")
