"""Allow and block rules for urls, matched by a trie of host labels and path segments.

A rule is a host and a path such as ``example.com/en/``.  It fits its host and
every subdomain if the url's path starts with the rule's path.  The trie holds a
rule under its host labels read from the right, then under its whole path
segments, so a url is judged in one walk however many rules there are.

The longest fitting rule decides: more host labels first, then the longer path;
of two equal rules, allow wins.  A url that no rule fits gets the default.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path) for crawled pages.
PAGE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: The most rules sent to every task; ``judge_urls_by_join`` takes any number.
MAX_RULES = 2_000_000

#: What ``page_verdicts`` returns, in DuckDB SQL over the pages table.
PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
        CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), split AS (
    SELECT page_id,
        translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts
), ruled AS (
    SELECT *, '.' || host AS h, CASE
        WHEN ends_with(h, '.www.example.com') AND starts_with(path, '/en/') THEN 'www.example.com/en/'
        WHEN ends_with(h, '.example.com') AND starts_with(path, '/en/') THEN 'example.com/en/'
        WHEN ends_with(h, '.com') AND starts_with(path, '/') THEN 'com/'
        WHEN ends_with(h, '.net') AND starts_with(path, '/es/') THEN 'net/es/'
        WHEN ends_with(h, '.net') AND starts_with(path, '/fr/') THEN 'net/fr/' END AS rule
    FROM split
)
SELECT page_id, host, path, rule,
    CASE WHEN rule IN ('example.com/en/', 'net/es/', 'net/fr/') THEN 'block' ELSE 'allow' END AS verdict
FROM ruled
"""


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Nested dicts by host label, then under "/" by path segment; "" holds path ends."""
    root: dict = {}
    for count, (verdict, host, path) in enumerate(rules):
        if count >= MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules; judge_urls_by_join takes any number")
        node = root
        for label in reversed(host.split(".")):
            node = node.setdefault(label, {})
        *whole, rest = path.split("/")
        node = node.setdefault("/", {})
        for segment in whole:
            node = node.setdefault(segment + "/", {})
        ends = node.setdefault("", {})
        if ends.get(rest, ("", ""))[1] != "allow":
            ends[rest] = (host + path, verdict)
    return root


def longest_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The (rule, verdict) that decides this url, if any fits."""
    best, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label) if label != "/" else None
        if node is None:
            break
        best = _longest_path(node["/"], path) or best if "/" in node else best
    return best


def _longest_path(node: dict, path: str) -> tuple[str, str] | None:
    best, start = None, 0
    while True:
        ends = node.get("", {})
        fitting = [rest for rest in ends if path.startswith(rest, start)]
        if fitting:
            best = ends[max(fitting, key=len)]
        slash = path.find("/", start)
        node = node.get(path[start : slash + 1]) if slash >= 0 else None
        if node is None:
            return best
        start = slash + 1


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substr(url, start + 3)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]], key: str = "page_id", default: str = "allow"
) -> DataFrame:
    """One row per page: key, host, path, the rule that decided (or null) and the verdict.

    A null url has an empty host and path, which no rule fits.  Repeated rows
    are judged each, and other columns are ignored.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [longest_rule(trie.value, h, p) or (None, default) for h, p in zip(host, path)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    return parts.withColumn("found", decide("host", "path")).select(key, "host", "path", "found.rule", "found.verdict")


def _last_labels(host: Column, count: Column) -> Column:
    """The last ``count`` labels of a host."""
    return F.array_join(F.slice(F.split(host, r"\."), -count, count), ".")


def _first_segments(path: Column, count: Column) -> Column:
    """The first ``count`` whole segments of a path, each with its slash."""
    return F.array_join(F.transform(F.slice(F.split(path, "/"), F.lit(1), count), lambda segment: F.concat(segment, F.lit("/"))), "")


def judge_urls_by_join(pages: DataFrame, rules: DataFrame, key: str = "page_id", default: str = "allow") -> DataFrame:
    """What ``judge_urls`` returns, for rules that are too many to send to every task.

    ``rules`` has the columns verdict, host and path; rows without a host or path fit nothing.
    Each distinct url is looked up under every host and every run of whole
    path segments that a rule can have, so urls meet only rules that share both.
    """
    whole = F.size(F.split("path", "/")) - 1
    known = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), (F.col("verdict") == "allow").alias("allows"),
        F.col("verdict").alias("rule_verdict"), F.size(F.split("host", r"\.")).alias("labels"), _first_segments(F.col("path"), whole).alias("start"),
    )
    deepest = known.agg(F.max("labels").alias("labels"), F.max(F.size(F.split("rule_path", "/")) - 1).alias("segments")).first()
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    labels = F.least(F.size(F.split("host", r"\.")), F.lit(deepest["labels"] or 1))
    segments = F.least(whole, F.lit(deepest["segments"] or 0))
    places = parts.select("host", "path").distinct().withColumn("labels", F.explode(F.sequence(F.lit(1), labels)))
    places = places.withColumn("segments", F.explode(F.sequence(F.lit(0), segments))).select(
        "host", "path", _last_labels(F.col("host"), F.col("labels")).alias("rule_host"),
        _first_segments(F.col("path"), F.col("segments")).alias("start"),
    )
    fitting = places.join(known, ["rule_host", "start"]).where(F.startswith("path", "rule_path"))
    longest = F.max(F.struct("labels", F.length("rule_path"), "allows", "rule_host", "rule_path", "rule_verdict"))
    decided = fitting.groupBy("host", "path").agg(longest.alias("best"))
    return parts.join(decided, ["host", "path"], "left").select(
        key, "host", "path", F.concat("best.rule_host", "best.rule_path").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every row of ``pages``."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), PAGE_RULES)
