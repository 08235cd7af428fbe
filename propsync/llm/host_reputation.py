"""URL filtering by explicit rules and, where none fits, by the reputation of the host.

Reputations are shares of bad pages, estimated by empirical Bayes: a host's labelled pages are
shrunk towards its registered domain, a domain's towards its suffix, a suffix's towards all
pages.  A host is blocked only if even the lower bound of its share is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import lookup
from ..session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Second-level labels under which countries register names, as in example.co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "host")


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[str, ...]) -> Column:
    """The longest rule (host and path, like ``example.org/fr/``) that fits the host or a parent of it, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _parents(host: Column) -> dict[str, Column]:
    """Suffix and registered domain of a host name."""
    labels = F.split(host, r"\.")
    shared = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*SHARED_LABELS)
    length = F.when(shared, 2).otherwise(1)
    return {"suffix": F.array_join(F.slice(labels, -F.least(length, F.size(labels)), length), "."),
            "domain": F.array_join(F.slice(labels, -F.least(length + 1, F.size(labels)), length + 1), ".")}


def reputations(outcomes: DataFrame, bound_deviations: float = 1.645) -> DataFrame:
    """One row per ``host``: its expected share of bad pages, ``bad_share``, and that share's lower bound.

    ``outcomes`` has ``host`` and ``bad``: 1 or 0 for a labelled page, null for one without label.
    A host without labels has its domain's expectation.  The strength of each prior follows from
    how much the shares at its level differ beyond chance.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k"))
    parents = _parents(F.col("host"))
    table = hosts.select("host", parents["suffix"].alias("suffix"), parents["domain"].alias("domain"), "n", "k")
    total = table.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    overall = ((total["k"] or 0) + 0.5) / ((total["n"] or 0) + 1.0)
    parent, above = F.lit(overall), None
    for level in LEVELS:
        counts = table.groupBy(*LEVELS[:LEVELS.index(level) + 1]).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        strength = _prior_strength(counts, overall)
        if above is not None:
            counts = counts.join(above, list(LEVELS[:LEVELS.index(level)]))
            parent = F.col("mean")
        a = strength * parent + F.col("k")
        b = strength * (1 - parent) + F.col("n") - F.col("k")
        above = counts.select(*LEVELS[:LEVELS.index(level) + 1], (a / (a + b)).alias("mean"), (a + b).alias("weight"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return above.select("host", F.col("mean").alias("bad_share"),
                        F.greatest(F.col("mean") - bound_deviations * deviation, F.lit(0.0)).alias("lower_bound"))


def _prior_strength(counts: DataFrame, overall: float) -> float:
    """Number of pages that the prior of a level is worth, by the method of moments, between 1 and 1000."""
    share = F.col("k") / F.col("n")
    row = counts.where("n > 0").agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"),
                                    F.sum(F.col("n") * (share - overall) ** 2).alias("spread")).first()
    if not row["groups"]:
        return 1.0
    chance = overall * (1 - overall)
    excess = row["spread"] / row["n"] - chance * row["groups"] / row["n"]
    return min(1000.0, max(1.0, chance / excess - 1)) if excess > 0 else 1000.0


def judge(pages: DataFrame, allow: tuple[str, ...], block: tuple[str, ...], max_bad_share: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``bad_share``, ``lower_bound`` and ``verdict`` to pages.

    ``pages`` has ``url`` and ``bad`` (1, 0 or null).  Every page gets a verdict, ``allow`` or
    ``block``: the longest fitting rule's, else ``block`` if the lower bound of the host's bad
    share is over ``max_bad_share``.  Pages without a host share one reputation.
    """
    added = ("host", "path", "rule", "bad_share", "lower_bound", "verdict")
    url = F.col("url")
    placed = pages.select(*(c for c in pages.columns if c not in added), url_host(url).alias("host"), url_path(url).alias("path"))
    ruled = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), (*allow, *block)))
    by_host = F.when(F.col("lower_bound") > max_bad_share, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow").otherwise(by_host)
    known = materialize(reputations(placed.select("host", "bad")), "hosts")
    return lookup(ruled, known, "host").withColumn("verdict", verdict)
