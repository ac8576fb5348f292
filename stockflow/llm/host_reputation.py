"""Filter urls by rules and, where none fits, by the reputation of their host.

Labelled pages give each host good and bad outcomes. A host with few of them is judged mostly by
its registered domain, that by its suffix, and that by all pages: at each level the rate of the
level above is a beta prior worth some number of pages. How much the groups of a level differ
beyond chance decides that number, so it is estimated from the data (empirical Bayes, by moments).
A url is blocked when even a generous bound of its host's rate of good pages is below LEAST_GOOD.

Null urls and urls without "://" have an empty host and path. They are judged by the overall rate,
as are hosts that have no outcomes at any level. With no outcome at all, everything is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.sources.store import output_root

#: A url is blocked if its host's rate of good pages is surely below this.
LEAST_GOOD = 0.5
#: Standard deviations of the posterior between its mean and the bound.
DEVIATIONS = 1.0
#: The fewest and most pages that a prior can be worth.
WEAKEST, STRONGEST = 1.0, 1000.0
#: Labels under which many two-letter countries register domains, as in "co.uk" and "com.br".
SHARED_LABELS = ("ac", "co", "com", "edu", "gob", "gov", "govt", "ne", "net", "nom", "or", "org")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains and for paths that start with `path`."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _after_scheme(url: Column) -> Column:
    """What stands behind the first "://", or nothing."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host_of(url: Column) -> Column:
    """Up to "/", "?", "#" or the end, A-Z in lower case."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """From the end of the host up to "?", "#" or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _labels(host: Column, more: int) -> Column:
    """The last labels of a host: its suffix and `more` labels before it."""
    labels = F.split(host, r"\.")
    shared = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SHARED_LABELS)
    return F.when(shared, F.substring_index(host, ".", -2 - more)).otherwise(F.substring_index(host, ".", -1 - more))


def suffix_of(host: Column) -> Column:
    """What domains are registered under: the last label, or the last two as in "co.uk"."""
    return _labels(host, 0)


def domain_of(host: Column) -> Column:
    """The domain that one registers: the suffix and the label before it."""
    return _labels(host, 1)


def _shrunk(groups: DataFrame) -> DataFrame:
    """Groups with pages, good and prior: also their posterior rate and its weight in pages."""
    chance = F.col("prior") * (1 - F.col("prior"))
    square = F.pow(F.col("good") / F.col("pages") - F.col("prior"), 2)
    # Binomial rates of n pages vary by chance / n; what is more comes from real differences. Where
    # all outcomes are alike, nothing tells groups apart.
    alike = F.try_divide(F.sum((F.col("pages") - 1) * chance), F.sum(F.col("pages") * square) - F.sum(chance)) - 1
    worth = F.when(alike > 0, F.greatest(F.least(alike, F.lit(STRONGEST)), F.lit(WEAKEST)))
    prior_pages = groups.agg(F.coalesce(worth, F.lit(STRONGEST))).first()[0]
    total = F.col("pages") + prior_pages
    return groups.withColumn("rate", (F.col("good") + prior_pages * F.col("prior")) / total).withColumn("weight", total)


def host_rates(outcomes: DataFrame) -> tuple[float, DataFrame, DataFrame, DataFrame]:
    """The overall rate of good pages, and tables of suffixes, domains and hosts with their rates.

    `outcomes` holds host, good, from 0 to 1, and the number of pages that had this outcome; rows
    without good don't count. They are summed by host before all else and written once.
    """
    output_root(outcomes.sparkSession)
    hosts = (outcomes.where("good IS NOT NULL").groupBy("host")
             .agg(F.sum("pages").alias("pages"), F.sum(F.col("good") * F.col("pages")).alias("good"))
             .withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("host"))).checkpoint())
    sums = [F.sum("pages").alias("pages"), F.sum("good").alias("good")]
    overall = hosts.agg(F.coalesce((F.sum("good") + 1) / (F.sum("pages") + 1), F.lit(1.0))).first()[0]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(overall)))
    above = suffixes.select("suffix", F.col("rate").alias("prior"))
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*sums).join(above, "suffix"))
    above = domains.select("domain", F.col("rate").alias("prior"))
    return overall, suffixes, domains, _shrunk(hosts.join(above, "domain"))


def upper_bound(rate: Column, weight: Column) -> Column:
    """A generous bound of a beta posterior: some standard deviations above its mean."""
    return rate + DEVIATIONS * F.sqrt(rate * (1 - rate) / (weight + 1))


def judged(pages: DataFrame, outcomes: DataFrame, rules: list[Rule]) -> DataFrame:
    """Pages with host, path, the longest rule that fits or null, and verdict allow or block.

    `outcomes` is as for host_rates. Of rules that are equally long, the one whose host comes last
    in the alphabet wins. Columns of pages with the name of a result are replaced.
    """
    overall, suffixes, domains, hosts = host_rates(outcomes)
    levels = [(hosts, "host", F.col("host")), (domains, "domain", domain_of(F.col("host"))),
              (suffixes, "suffix", suffix_of(F.col("host")))]
    found = (pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))))
    names = found.select("host").distinct()
    for rates, name, key in levels:
        rates = rates.select(F.col(name).alias("_key"), upper_bound(F.col("rate"), F.col("weight")).alias(f"_{name}"))
        names = names.join(rates, key == F.col("_key"), "left").drop("_key")
    bound = names.select(F.col("host").alias("_name"), F.coalesce("_host", "_domain", "_suffix", F.lit(overall)).alias("_bound"))
    by_length = sorted(rules, key=lambda r: (len(r.host + r.path), r.host), reverse=True)
    first = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(
        F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in by_length]
    rule = F.coalesce(*first, F.lit(None).cast("struct<rule: string, verdict: string>"))
    by_host = F.when(F.col("_bound") < LEAST_GOOD, "block").otherwise("allow")
    return (found.join(bound, F.col("host") == F.col("_name"), "left").withColumn("_rule", rule)
            .withColumn("rule", F.col("_rule.rule"))
            .withColumn("verdict", F.coalesce("_rule.verdict", by_host)).drop("_rule", "_name", "_bound"))
