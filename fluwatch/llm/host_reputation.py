"""URL filter: list rules first, then the reputation of the page's host.

Pages that a list rule decides are labelled outcomes (allowed or blocked).  The
other pages are judged by their host.  A host with few outcomes says little by
itself, so its share of blocked pages is shrunk towards its registered domain,
that towards its public suffix, and that towards all outcomes.  Each level has a
beta prior whose mean is the parent's and whose strength is estimated from how
much the shares of siblings differ (method of moments).  A page is blocked if
the lower bound of its host's posterior exceeds a limit.

A null URL, or one without ``://``, has an empty host and path; such pages share
one reputation.  Without outcomes every page is allowed.  Repeated rows are judged
alike, and only per-host counts are shuffled before the verdicts are joined back.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


# Suffixes of two labels under which names are registered.
SECOND_LEVEL = "(?:ac|co|com|edu|gov|net|org)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def add_url_parts(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, URL, 1), CAPITALS, SMALL),
        "path": F.regexp_extract(url, URL, 2),
    })


def match_rules(rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits ``host`` and ``path``; null if none fits."""
    def fits(r: Rule) -> Column:
        return ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))

    longest = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    found = [F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def _shrink(level: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Posterior (a, b) of each ``key``, from its own counts and its parent's posterior mean.

    The prior's strength is 1 / rho - 1, where rho is the part of the variance
    between siblings that binomial noise does not explain.
    """
    rows = level.join(parent.select(parent_key, (F.col("a") / (F.col("a") + F.col("b"))).alias("mean")), parent_key)
    n, mean = F.col("n"), F.col("mean")
    excess = (n * F.pow(F.col("bad") / n - mean, 2) - mean * (1 - mean)) / F.greatest(n - 1, F.lit(1))
    strength = rows.filter("n > 1").agg(
        (F.sum(excess * (n - 1)) / F.sum(mean * (1 - mean) * (n - 1))).alias("rho")
    ).select((1 / F.least(F.greatest(F.coalesce("rho", F.lit(0.5)), F.lit(0.01)), F.lit(0.9)) - 1).alias("strength"))
    a, b = F.col("strength") * mean + F.col("bad"), F.col("strength") * (1 - mean) + n - F.col("bad")
    # ``strength`` is the single row of a global aggregate.
    return rows.join(F.broadcast(strength)).select(*[c for c in level.columns if c not in ("n", "bad")], a.alias("a"), b.alias("b"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior (a, b) of a page being blocked, per host.

    ``outcomes`` has ``host`` and ``bad``: 1, 0, or null for a page without a label.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    suffix = F.regexp_extract("host", rf"(?:^|\.)({SECOND_LEVEL}\.[a-z]{{2}}|[^.]*)$", 1)
    name = F.regexp_extract(F.expr("left(host, greatest(length(host) - length(suffix) - 1, 0))"), r"[^.]*$", 0)
    hosts = hosts.withColumn("suffix", suffix).withColumn("domain", F.concat_ws(".", name, "suffix"))
    total = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*total)
    suffixes = domains.groupBy("suffix").agg(*total).withColumn("all", F.lit(1))
    # One outcome of either kind keeps the top level's mean inside (0, 1).
    everything = suffixes.groupBy("all").agg((F.sum("bad") + 0.5).alias("a"), (F.sum("n") - F.sum("bad") + 0.5).alias("b"))
    by_suffix = _shrink(suffixes, "suffix", everything, "all").drop("all")
    by_domain = _shrink(domains, "domain", by_suffix, "suffix").drop("suffix")
    return _shrink(hosts.drop("suffix"), "host", by_domain, "domain").drop("domain")


def filter_urls(pages: DataFrame, rules: list[Rule], limit: float = 0.5, deviations: float = 1.0) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_bound`` to each page.

    ``blocked_bound`` is the posterior mean less ``deviations`` standard deviations;
    a page that no rule fits is blocked if it is above ``limit``.
    """
    matched = add_url_parts(pages.drop("rule", "verdict", "blocked_bound")).withColumn("_match", match_rules(rules))
    bad = (F.col("_match.verdict") == "block").cast("int")
    a, b = F.col("a"), F.col("b")
    bound = F.greatest(F.lit(0.0), a / (a + b) - deviations * F.sqrt(a * b / (F.pow(a + b, 2) * (a + b + 1))))
    known = host_reputation(matched.select("host", bad.alias("bad"))).select("host", bound.alias("blocked_bound"))
    out = matched.join(known, "host", "left")
    learned = F.when(F.col("blocked_bound") > limit, "block").otherwise("allow")
    return out.withColumns({"rule": F.col("_match.rule"), "verdict": F.coalesce("_match.verdict", learned)}).drop("_match")
