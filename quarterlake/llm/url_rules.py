"""Verdicts on URLs from written rules and from rules mined out of labelled URLs.

FP-growth finds combinations of URL tokens that occur often; those that mostly come with a
blocked page become rules. An inverted index from each rule's first token to the rule finds
the rules that a URL can match.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

_BLOCKED = "label=block"


class HostRule(NamedTuple):
    """Holds for a host and its subdomains, on paths that start with ``path``."""
    verdict: str
    host: str
    path: str


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_host_rules(urls: DataFrame, rules: list[HostRule]) -> DataFrame:
    """``urls`` with ``host``, ``path``, and ``rule`` and ``rule_verdict`` of the longest rule that fits, or null."""
    placed = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = lambda r: ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
    first = lambda value: F.coalesce(*[F.when(fits(r), F.lit(value(r))) for r in longest_first], F.lit(None).cast("string"))
    return placed.withColumns({"rule": first(lambda r: r.host + r.path), "rule_verdict": first(lambda r: r.verdict)})


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: labels of the host, path segments, names and values of the query."""
    parts = lambda text, by, kind: F.transform(F.filter(F.split(text, by), lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))
    query = F.coalesce(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit(""))
    return F.array_distinct(F.concat(parts(host_of(url), r"[.:@-]", "host="), parts(path_of(url), "[/._-]", "path="),
                                     parts(query, "&", "query=")))


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.8,
               least_urls: int = 25, training_rows: int = 1_000_000) -> DataFrame:
    """``tokens``, ``confidence``, ``support`` of token combinations that mark blocked URLs.

    ``labelled`` has url and blocked (boolean); rows with a null in either are left out. At
    most about ``training_rows`` rows, chosen by a hash of the URL, are mined. Tokens that
    occur in a share of less than ``min_support``, or in fewer than ``least_urls``, are left out
    first, so the number of rules does not grow with the data.
    """
    rows = labelled.select("url", "blocked").dropna()
    count = max(rows.count(), 1)
    if count > training_rows:
        rows = rows.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * training_rows / count))
    items = rows.select(F.concat(url_tokens(F.col("url")), F.when(F.col("blocked"), F.array(F.lit(_BLOCKED)))
                                 .otherwise(F.array().cast("array<string>"))).alias("items"))
    support = min(1.0, max(min_support, least_urls / min(count, training_rows)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    return (model.associationRules.where(F.col("consequent") == F.array(F.lit(_BLOCKED)))
            .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"))


def urls_matching(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``url`` that hold all tokens of some rule."""
    index = rules.select("tokens", F.element_at("tokens", 1).alias("token"))
    tokens = urls.select("url").where("url is not null").distinct().withColumn("own", url_tokens(F.col("url")))
    return (tokens.select("url", "own", F.explode("own").alias("token")).join(index, "token")
            .where(F.size(F.array_except("tokens", "own")) == 0).select("url").distinct())


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[HostRule], **mining) -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block).

    A written rule decides where one fits; elsewhere a mined rule blocks and all else is
    allowed. A null URL, or one without ``://``, has an empty host and path. Repeated rows
    get the same verdict.
    """
    judged = apply_host_rules(pages, rules)
    open_urls = judged.where("rule is null")
    matched = urls_matching(open_urls, mine_rules(labelled, **mining)).withColumn("_mined", F.lit("block"))
    return (judged.join(matched, "url", "left")
            .withColumn("verdict", F.coalesce("rule_verdict", "_mined", F.lit("allow"))).drop("_mined", "rule_verdict"))
