"""URL filtering based on allow/block rules and empirical Bayes host reputation.

The bad-page rate is modelled hierarchically: public suffix, registered domain, then host. Each level has a beta prior
centred on its parent's rate, with the prior strength estimated from the variance of the labelled outcomes at that
level. A host with many labels is scored mostly on its own data, while one with few is shrunk towards its domain's
rate.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.functions.columns import typed_lit
from feedwharf.llm.frames import deduplicate_by_id, workspace
from feedwharf.llm.urls import (
    host_name,
    public_suffix,
    registered_domain,
    url_host,
    url_path,
)
from feedwharf.operators.joins import join_lookup
from feedwharf.scratch import materialize

# Hierarchy levels from coarsest to finest. ``web`` is the root shared by all hosts.
LEVELS = ("web", "suffix", "domain", "name")

# Suffixes of each level's count columns: labelled pages and bad pages.
COUNTS = ("n", "bad")

# Prior strength in pseudo-counts: minimum, maximum, and the default when there is too little data to estimate it.
WEAKEST_PRIOR = 2.0
STRONGEST_PRIOR = 200.0
DEFAULT_PRIOR = 10.0


class UrlRule(NamedTuple):
    """An allow/block rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    z_score: float = 1.645,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Allow or block each page (``page_id``, ``url``) using labelled ``outcomes`` (``url``, boolean ``bad``).

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when
    the lower bound of its host's bad-page rate (the posterior mean minus ``z_score`` standard deviations) exceeds
    ``max_bad_rate``. ``suffixes`` lists additional public suffixes, such as shared hosting domains.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``n_labelled``, ``bad_rate`` and
    ``bad_rate_low``. A URL that is null or lacks ``://`` gets an empty host and path, and that host is scored like any
    other. Each outcome row with a non-null ``bad`` is one observation; if there are none, only rules can block a page.
    Null and duplicate ids, extra columns and empty input follow the package conventions.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ConfigurationError("A rule's verdict is 'allow' or 'block'")
    pages = deduplicate_by_id(pages, "page_id", "url")
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    reputations = compute_host_reputations(
        outcomes.select("url", "bad").union(unlabelled), z_score, suffixes
    )

    pages = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    pages = pages.withColumns({"name": host_name("host"), "ruling": _match_rule(rules)})
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    return join_lookup(pages, reputations.drop("domain", "suffix"), ["name"]).select(
        "page_id",
        "host",
        "path",
        F.concat("ruling.host", "ruling.path").alias("rule"),
        F.coalesce("ruling.verdict", reputation_verdict).alias("verdict"),
        "n_labelled",
        "bad_rate",
        "bad_rate_low",
    )


def compute_host_reputations(
    outcomes: DataFrame, z_score: float = 1.645, suffixes: Sequence[str] = ()
) -> DataFrame:
    """Compute the posterior bad-page rate for each host in ``outcomes`` (``url``, boolean ``bad``).

    Returns ``name``, ``domain``, ``suffix``, ``n_labelled``, the posterior mean ``bad_rate`` and its lower bound
    ``bad_rate_low``. Rows with a null ``bad`` are not counted as observations, but their hosts are still scored.
    """
    with workspace(outcomes.sparkSession, "reputation") as work:
        hosts = work.store(
            outcomes.groupBy(host_name(url_host("url")).alias("name"))
            .agg(F.count("bad").alias("name_n"), F.count_if("bad").alias("name_bad"))
            .withColumn("domain", registered_domain(F.col("name"), suffixes))
            .withColumns({"suffix": public_suffix("domain"), "web": F.lit("")})
        )
        # Bottom-up pass: roll up each level's effective counts to its parent.
        counts, strengths = hosts, {}
        for depth in range(len(LEVELS) - 1, 0, -1):
            level, parent = LEVELS[depth], LEVELS[depth - 1]
            strengths[level] = _estimate_prior_strength(counts, level, parent)
            sums = {
                f"{parent}_{metric}": F.sum(
                    _compute_effective_count(level, metric, strengths[level])
                )
                for metric in COUNTS
            }
            counts = work.store(
                counts.groupBy(*LEVELS[:depth]).agg(
                    *(sums[name].alias(name) for name in sums)
                )
            )
            hosts = join_lookup(hosts, counts.select(parent, *sums), [parent])

        # Top-down pass: exclude the child's own contribution at each level to avoid double counting pages.
        mean = (F.col("web_bad") + 0.5) / (F.col("web_n") + 1)
        for level, child in zip(LEVELS[1:], [*LEVELS[2:], None]):
            n, bad = (F.col(f"{level}_{metric}") for metric in COUNTS)
            if child:
                n, bad = n - _compute_effective_count(
                    child, "n", strengths[child]
                ), bad - _compute_effective_count(child, "bad", strengths[child])
            mean = (bad + strengths[level] * mean) / (n + strengths[level])
        stddev = F.sqrt(mean * (1 - mean) / (F.col("name_n") + strengths["name"] + 1))
        rates = mean.alias("bad_rate"), F.greatest(
            mean - z_score * stddev, F.lit(0.0)
        ).alias("bad_rate_low")
        return materialize(
            hosts.select(
                "name", "domain", "suffix", F.col("name_n").alias("n_labelled"), *rates
            )
        )


def _compute_effective_count(level: str, metric: str, strength: float) -> Column:
    """Down-weight a count for the parent level, since even a large host is only one draw from its domain's prior."""
    return (
        F.col(f"{level}_{metric}") * (strength + 1) / (F.col(f"{level}_n") + strength)
    )


def _estimate_prior_strength(counts: DataFrame, level: str, parent: str) -> float:
    """Estimate a level's prior strength (alpha + beta) using the method of moments.

    For k siblings with n pages each and N in total, Pearson's chi-squared statistic is about k - 1 under independence.
    An intraclass correlation rho = 1 / (strength + 1) increases it by rho * (N - sum(n * n) / N - (k - 1)).
    """
    n = F.col(f"{level}_n").cast("double")
    bad = F.col(f"{level}_bad").cast("double")
    rate = F.sum(bad) / F.sum(n)
    dof = F.count("*") - 1
    chi_squared = F.try_divide(
        F.sum(bad * bad / n) - F.sum(bad) * rate, rate * (1 - rate)
    )
    parent_stats = (
        counts.filter(n > 0)
        .groupBy(parent)
        .agg(
            (chi_squared - dof).alias("excess"),
            (F.sum(n) - F.sum(n * n) / F.sum(n) - dof).alias("scale"),
        )
    )
    excess, scale = parent_stats.dropna().agg(F.sum("excess"), F.sum("scale")).first()
    if not scale or scale < 1:
        return DEFAULT_PRIOR
    return (
        min(max(scale / excess - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if excess > 0
        else STRONGEST_PRIOR
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the highest-priority rule matching a row's ``host`` and ``path`` as a struct, or null if none match."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    rule_type = "struct<verdict: string, host: string, path: string>"
    rules_array = typed_lit(
        [rule._asdict() for rule in sorted_rules], f"array<{rule_type}>"
    )

    def matches_url(rule: Column) -> Column:
        host_matches = F.endswith(
            F.concat(F.lit("."), "host"), F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.startswith("path", rule["path"])

    return F.get(F.filter(rules_array, matches_url), 0)
