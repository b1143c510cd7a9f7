"""URL filters: path rules first, then an empirical-Bayes reputation of the host.

Labelled page outcomes update a beta prior at three levels: the suffix's prior
comes from all pages, a registered domain's from its suffix, a host's from its
domain.  How strongly a level is pulled towards its parent is estimated from
how much its groups differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.llm.common import materialised, read_text_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Registered domains below these suffixes have three labels.
TWO_PART_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz", "co.za")
# A host is blocked when even the upper bound of its share of good pages stays below this.
MIN_GOOD_SHARE = 0.5
BOUND_DEVIATIONS = 1.64


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


CORPUS_RULES = (UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"),
                UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es/"),
                UrlRule("block", "net", "/fr/"))


def url_host(url: Column) -> Column:
    """Host in lower case: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path from the host's end up to ``?``, ``#`` or the end; empty if the url has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def url_suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_PART_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_PART_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def _prior_weight(groups: DataFrame) -> float:
    """Pages the parent's share counts for, from the spread of shares between groups of (n, good).

    The moment estimate of a beta-binomial's correlation; 1 to 1,000 pages.
    """
    share = F.col("good") / F.col("n")
    x = groups.agg(F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("good").alias("good"),
                   F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("n") * share * share).alias("between")).first()
    if not x["n"] or x["groups"] < 2:
        return 1.0
    p = x["good"] / x["n"]
    noise, room = p * (1 - p), x["n"] - x["squares"] / x["n"]
    if noise <= 0 or room <= x["groups"] - 1:
        return 1000.0
    correlation = (x["between"] - x["n"] * p * p - noise * (x["groups"] - 1)) / (noise * (room - (x["groups"] - 1)))
    return min(1000.0, max(1.0, 1 / correlation - 1)) if correlation > 0 else 1000.0


def host_reputation(pages: DataFrame) -> DataFrame:
    """(host, good_share, upper_share) for every non-null host of ``pages`` (host, good: 1, 0 or null if unlabelled).

    ``good_share`` is the posterior mean; ``upper_share`` lies BOUND_DEVIATIONS
    posterior deviations above it.  Without any outcome the prior is one half.
    """
    hosts = materialised(
        pages.where("host is not null").groupBy("host")
        .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", url_suffix(F.col("host"))))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    prior = F.lit(((total["good"] or 0) + 1) / ((total["n"] or 0) + 2))
    known = None
    for level, above in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        groups = hosts.groupBy(level, *filter(None, [above])).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        weight = _prior_weight(groups.where("n > 0"))
        known = (groups.withColumn("parent", prior) if above is None
                 else groups.join(known.select(above, F.col("mean").alias("parent")), above))
        a, b = F.col("parent") * weight + F.col("good"), (1 - F.col("parent")) * weight + F.col("n") - F.col("good")
        known = known.withColumn("mean", a / (a + b)).withColumn(
            "deviation", F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1))))
    return known.select("host", F.col("mean").alias("good_share"),
                        F.least(F.lit(1.0), F.col("mean") + BOUND_DEVIATIONS * F.col("deviation")).alias("upper_share"))


def filter_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = CORPUS_RULES, id_col: str = "page_id",
                url_col: str = "url", outcome_col: str = "good") -> DataFrame:
    """(page_id, host, path, rule, verdict, good_share) per row of ``pages``.

    ``outcome_col`` is 1 for a page labelled good, 0 for bad, null for others.
    The longest matching rule decides; any other url is blocked when its
    host's reputation is surely bad.  Urls without a host share one reputation.
    """
    url = F.col(url_col).cast("string")
    rows = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"),
                        F.when(F.col(outcome_col).isin(0, 1), F.col(outcome_col).cast("long")).alias("good"))
    known = rows.join(host_reputation(rows), "host")
    known = known.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    by_host = F.when(F.col("upper_share") < MIN_GOOD_SHARE, F.lit("block")).otherwise(F.lit("allow"))
    return known.select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                        F.coalesce(F.col("match.verdict"), by_host).alias("verdict"), "good_share")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every page url.

    A page's outcome is the quality label of its document, whose id is the
    first number that is a whole path segment of the url (less its extension).
    """
    pages = read_text_table(spark, root, "pages").select("page_id", "url")
    labels = (read_text_table(spark, root, "labels").where("doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("good")))
    doc_id = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?(?:/|$)", 1)
    return filter_urls(pages.withColumn("doc_id", doc_id.try_cast("long"))
                       .join(labels, "doc_id", "left"))
