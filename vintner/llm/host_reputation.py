"""Allow or block pages by their address: fixed rules first, then the host's record.

A rule names a host with all its subdomains and the start of a path; the
longest one that fits decides. Other pages are judged by how earlier pages of
their host turned out. Few pages say little, so each rate of good pages is
shrunk towards the next wider group: hosts towards their registered domain,
domains towards their suffix, suffixes towards the whole. How strongly is
estimated from how much the groups of a level differ (an empirical Bayes
beta-binomial prior). A host is blocked only when its rate of good pages is
almost surely below ``min_good_rate``: the posterior beta distribution has at
least ``CERTAINTY`` of its mass there.

Outcomes are counted per host before anything is shuffled, and pages carry
only their address into the join, so a host with a third of all pages is a few
numbers on one side and a partition that Spark splits on the other.

Defined results: an address that is null or has no ``://`` has an empty host
and path, no rule, and the record of all such pages. Repeated rows are judged
one by one. Other columns are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import lgamma
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintner.session import materialize

CERTAINTY = 0.975

# Second labels under which domains are registered, as in "co.uk".
SHARED_SECOND_LABELS = ["ac", "co", "com", "edu", "gov", "net", "org"]


@dataclass(frozen=True)
class Rule:
    action: str  # allow or block
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and one label before it."""
    shared = "|".join(SHARED_SECOND_LABELS)
    found = F.regexp_extract(host, rf"([^.]+\.(?:(?:{shared})\.[a-z][a-z]|[^.]+))$", 1)
    return F.when(found == "", host).otherwise(found)


def suffix_of(domain: Column) -> Column:
    return F.regexp_replace(domain, r"^[^.]*\.", "")


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The name and action of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<name:string,action:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("name"), F.lit(r.action).alias("action"))).otherwise(found)
    return found


def prior_strength(groups: DataFrame) -> float:
    """How many pages the wider group's rate is worth, from the spread of the groups' rates.

    With p_i good of n_i pages, the rates vary by more than chance alone would
    make them; the excess variance v fixes the beta prior's size as m(1-m)/v - 1.
    """
    rate = F.col("good") / F.col("n")
    r = groups.agg(
        F.sum("good").alias("good"),
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        F.sum(rate * rate * F.col("n")).alias("squares"),
    ).first()
    if not r["n"] or r["groups"] < 2:
        return 1.0
    mean = r["good"] / r["n"]
    spread = mean * (1 - mean)
    excess = (r["squares"] / r["n"] - mean**2) - spread * r["groups"] / r["n"]
    return min(max(spread / excess - 1, 1.0), 1000.0) if excess > 0 else 1000.0


def beta_below(a: np.ndarray, b: np.ndarray, x: float) -> np.ndarray:
    """The chance that a beta(a, b) variable is below ``x``, between 0 and 1.

    The incomplete beta function as a continued fraction, evaluated from the
    front. It converges fast below the mean; above it, the mirrored variable
    is used.
    """
    mirrored = x > (a + 1) / (a + b + 2)
    p, q = np.where(mirrored, b, a), np.where(mirrored, a, b)
    y = np.where(mirrored, 1 - x, x)
    gamma = np.vectorize(lgamma, otypes=[float])
    front = np.exp(gamma(p + q) - gamma(p) - gamma(q) + p * np.log(y) + q * np.log1p(-y)) / p
    # Ratios of successive numerators and denominators, whose product is the fraction.
    upper, lower = np.ones_like(y), 1 / (1 - (p + q) * y / (p + 1))
    value, m, change = lower.copy(), 0, np.zeros_like(y)
    while np.any(np.abs(change - 1) > 1e-13):
        m += 1
        even = m * (q - m) * y / ((p + 2 * m - 1) * (p + 2 * m))
        odd = -(p + m) * (p + q + m) * y / ((p + 2 * m) * (p + 2 * m + 1))
        change = np.ones_like(y)
        for term in (even, odd):
            upper, lower = 1 + term / upper, 1 / (1 + term * lower)
            change = change * upper * lower
        value = value * change
    return np.where(mirrored, 1 - front * value, front * value)


def host_records(outcomes: DataFrame, work: str, min_good_rate: float = 0.5) -> DataFrame:
    """Each host's posterior rate of good pages, and how surely it is below ``min_good_rate`` (``surely_bad``).

    ``outcomes`` has a ``host`` and a boolean ``good`` per labelled page. It is
    read once; counts per host are kept below ``work``.
    """
    counts = [F.count("*").alias("n"), F.sum(F.col("good").cast("double")).alias("good")]
    wider = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    hosts = outcomes.where("good is not null").groupBy("host").agg(*counts)
    hosts = materialize(hosts, "hosts", work)
    hosts = hosts.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("domain")))
    domains = hosts.groupBy("suffix", "domain").agg(*wider)
    suffixes = domains.groupBy("suffix").agg(*wider)
    total = suffixes.agg(*wider).first()
    overall = (total["good"] or 0.0) / total["n"] if total["n"] else 0.5

    def shrunk(groups: DataFrame, prior: Column) -> Column:
        k = F.lit(prior_strength(groups))
        return (F.col("good") + k * prior) / (F.col("n") + k)

    by_suffix = suffixes.select("suffix", shrunk(suffixes, F.lit(overall)).alias("suffix_rate"))
    by_domain = domains.join(by_suffix, "suffix").select(
        "domain", shrunk(domains, F.col("suffix_rate")).alias("domain_rate")
    )
    k = F.lit(prior_strength(hosts))

    @F.pandas_udf("double")
    def chance_below(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for good, bad in parts:
            # A host of a group without any good or bad page has a distribution on the edge.
            yield pd.Series(beta_below(good.to_numpy().clip(1e-9), bad.to_numpy().clip(1e-9), min_good_rate))

    joined = hosts.join(by_domain, "domain")
    a, b = F.col("good") + k * F.col("domain_rate"), F.col("n") - F.col("good") + k * (1 - F.col("domain_rate"))
    return joined.select(
        "host", F.col("n").alias("n_pages"), (a / (a + b)).alias("good_rate"), chance_below(a, b).alias("surely_bad")
    )


def judge_addresses(
    pages: DataFrame,
    records: DataFrame,
    rules: list[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    certainty: float = CERTAINTY,
) -> DataFrame:
    """The id, ``host``, ``path``, ``rule``, ``verdict``, ``good_rate`` and ``surely_bad`` of every page.

    Hosts without a record are allowed.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    joined = rows.join(records.select("host", "good_rate", "surely_bad"), "host", "left")
    found = joined.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    by_record = F.when(F.col("surely_bad") >= certainty, "block").otherwise("allow")
    return found.select(
        id_col, "host", "path", F.col("found.name").alias("rule"),
        F.coalesce("found.action", by_record).alias("verdict"), "good_rate", "surely_bad",
    )
