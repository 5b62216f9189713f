"""Judging URLs by the reputation of their hosts.

Labelled pages say how often a host's pages are good.  Most hosts have few
labels, so each rate is shrunk towards that of the level above: host to
registered domain to suffix to all pages.  Every level has a beta-binomial
prior whose weight comes from the data: the less groups of a level differ
beyond chance, the more a group's own rate gives way to its parent's.  A host
is blocked when even the upper bound of its posterior rate is too low, so
hosts with little evidence pass.  Short lists of rules override the verdict.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]], field: int) -> Column:
    """Field 0 (verdict) or 1 (host and path) of the longest rule that fits, or null.

    A rule (verdict, host, path) fits its host and all subdomains, if the path
    starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    cases = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.lit((verdict, h + p)[field]))
             for verdict, h, p in ordered]
    return F.coalesce(*cases, F.lit(None).cast("string"))


def reputation(outcomes: DataFrame, suffixes: Collection[str] = ()) -> DataFrame:
    """Posterior of each labelled host, domain and suffix: level, name, mean, deviation.

    ``outcomes`` has columns host and good (boolean).  Rows with a null in
    either, or an empty host, count for nothing.  Level ``all`` with an empty
    name holds the overall rate; without any outcome there are no rows.
    """
    good = F.col("good").cast("double")
    # Stored, as every level is counted from it.
    counts = stored(with_levels(outcomes.where("host != '' and good is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(good).alias("good")), suffixes), "host-outcomes")
    every = counts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).where("n > 0").select(
        F.lit("all").alias("level"), F.lit("").alias("name"), "n", "good",
        ((F.col("good") + 1) / (F.col("n") + 2)).alias("mean"), F.col("n").cast("double").alias("weight"))
    levels, parents = [every], every.select(F.col("name").alias("parent"), F.col("mean").alias("prior"))
    for level, above in zip(LEVELS, ("", *LEVELS)):
        parent = F.first(above) if above else F.lit("")
        groups = counts.groupBy(F.col(level).alias("name")).agg(
            parent.alias("parent"), F.sum("n").alias("n"), F.sum("good").alias("good"))
        shrunk = groups.join(parents, "parent").crossJoin(F.broadcast(prior_weight(groups)))
        mean = (F.col("good") + F.col("strength") * F.col("prior")) / (F.col("n") + F.col("strength"))
        shrunk = shrunk.select(F.lit(level).alias("level"), "name", "n", "good", mean.alias("mean"),
                               (F.col("n") + F.col("strength")).alias("weight"))
        levels.append(shrunk)
        parents = shrunk.select(F.col("name").alias("parent"), F.col("mean").alias("prior"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return reduce(DataFrame.unionByName, levels).select("level", "name", "mean", deviation.alias("deviation"))


def with_levels(hosts: DataFrame, suffixes: Collection[str] = ()) -> DataFrame:
    """Add a host's suffix and registered domain, which is one label longer.

    The suffix is the longest of ``suffixes`` (such as ``co.uk``) that the host
    ends in, else its last label.  A port belongs to neither.  A numeric address
    has no parts, so it is its own domain and suffix.
    """
    name = F.regexp_replace("host", r":\d*$", "")
    suffix, domain = F.substring_index(name, ".", -1), F.substring_index(name, ".", -2)
    for labels in sorted({suffix.count(".") + 1 for suffix in suffixes} - {1}):
        tail = F.substring_index(name, ".", -labels)
        listed = tail.isin([suffix for suffix in suffixes if suffix.count(".") + 1 == labels])
        suffix = F.when(listed, tail).otherwise(suffix)
        domain = F.when(listed, F.substring_index(name, ".", -labels - 1)).otherwise(domain)
    address = name.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    return (hosts.withColumn("domain", F.when(address, name).otherwise(domain))
            .withColumn("suffix", F.when(address, name).otherwise(suffix)))


def prior_weight(groups: DataFrame) -> DataFrame:
    """One row: how many labels the parent's rate counts for, by the moments of the groups' rates.

    The correlation of two labels of one group is estimated from the variance
    between and within groups; its inverse, less one, is the weight.  It is one
    label at least, so that a single label never decides alone.
    """
    totals = groups.agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"), F.count(F.lit(1)).alias("g"),
                        F.sum(F.col("n") * F.col("n")).alias("squares"),
                        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("kept"))
    overall = F.col("all_good") * F.col("all_good") / F.col("all_n")
    between = (F.col("kept") - overall) / F.greatest(F.col("g") - 1, F.lit(1))
    within = (F.col("all_good") - F.col("kept")) / F.greatest(F.col("all_n") - F.col("g"), F.lit(1))
    size = (F.col("all_n") - F.col("squares") / F.col("all_n")) / F.greatest(F.col("g") - 1, F.lit(1))
    shared = F.try_divide(between - within, between + (size - 1) * within)
    shared = F.least(F.greatest(F.coalesce(shared, F.lit(0.0)), F.lit(0.001)), F.lit(0.5))
    return totals.select((1 / shared - 1).alias("strength"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
               url_col: str = "url", lowest: float = 0.5, deviations: float = 2.0,
               suffixes: Collection[str] = ()) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block), posterior mean and upper bound.

    A page without a fitting rule is blocked if its host's posterior mean plus
    ``deviations`` standard deviations is below ``lowest``.  A host without
    labels has its domain's posterior, else its suffix's, else the overall one;
    with no labels at all, or no host, pages are allowed.  Repeated rows and
    those without an id are judged like any other.  ``suffixes`` are the public
    suffixes of more than one label, below which domains are registered.
    """
    host, path = host_and_path(F.col(f"`{url_col}`"))
    urls = pages.select(F.col(f"`{id_col}`").alias("page_id"), host.alias("host"), path.alias("path"))
    known = stored(reputation(outcomes, suffixes), "reputation")
    hosts = with_levels(urls.where("host != ''").select("host").distinct(), suffixes).withColumn("all", F.lit(""))
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(level).alias("level"), F.col(level).alias("name"))
                               for i, level in enumerate(("all", *LEVELS))]))
    judged = (hosts.select("host", keys.alias("key")).select("host", "key.*").join(known, ["level", "name"])
              .groupBy("host").agg(F.max_by(F.struct("mean", "deviation"), "rank").alias("best")))
    bound = F.col("best.mean") + deviations * F.col("best.deviation")
    verdict = F.when(bound < lowest, "block").otherwise("allow")
    return (urls.join(judged, "host", "left")
            .select("page_id", "host", "path", longest_rule(F.col("host"), F.col("path"), rules, 1).alias("rule"),
                    F.coalesce(longest_rule(F.col("host"), F.col("path"), rules, 0), verdict).alias("verdict"),
                    F.col("best.mean").alias("good_rate"), F.least(bound, F.lit(1.0)).alias("good_rate_bound")))


def labelled_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcome of each page whose URL ends in the number of a labelled document."""
    host, path = host_and_path(F.col("url"))
    number = F.regexp_extract(path, r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    urls = pages.select(host.alias("host"), F.when(number != "", number).cast("long").alias("doc_id"))
    return urls.join(labels.select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id").select("host", "good")


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by the quality labels of the documents that pages hold."""
    pages = read_table(spark, base_dir, "pages", ["page_id", "url"])
    labels = read_table(spark, base_dir, "labels", ["doc_id", "quality"])
    return judge_urls(pages, labelled_outcomes(pages, labels), RULES)
