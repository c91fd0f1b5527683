"""URL filtering by empirical-Bayes host reputation, using built-in functions.

Bad-page rates follow a hierarchy of beta priors: a host's prior is centred on its registered
domain's rate, the domain's on its suffix's rate, and the suffix's on the corpus rate. The prior
strength at each level is estimated from the labels. Hosts with few labels therefore shrink towards
their parent's rate, while hosts with many are scored mostly on their own labels. A host is blocked
only if its entire credible interval is above the threshold.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import DataFrame

from tillstar.functions.literals import literal, literal_list
from tillstar.llm.expressions import ascii_lower, unique_column_name
from tillstar.operators.relational import aggregate, aggregate_skew_safe, with_columns
from tillstar.sources.scratch import durable

# Common multi-label public suffixes. For any other hostname, the suffix is the last label.
MULTI_LABEL_SUFFIXES = frozenset("""
    ac.uk co.uk gov.uk org.uk com.au edu.au net.au org.au co.nz co.za co.in ac.jp co.jp ne.jp or.jp
    co.kr com.cn com.hk com.sg com.tw com.ar com.br com.mx com.tr blogspot.com github.io
    """.split())

# Minimum and maximum prior strength, as an equivalent number of labelled pages.
PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)

_HOST_SQL = ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")
_PATH_SQL = "regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1)"
# Strip the user info, port and trailing dot so that variants of a host share one reputation.
_SITE_SQL = (
    f"regexp_replace(substring_index({_HOST_SQL}, '@', -1), '[.]?(:[0-9]*)?$', '')"
)

# Maps each level of the hierarchy to the parent level that provides its prior, from the top down.
_PARENT_LEVELS = {"suffix": "corpus", "domain": "suffix", "site": "domain"}


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def fits(self) -> str:
        host_matches = f"endswith('.' || host, {literal('.' + self.host)})"
        return f"{host_matches} AND startswith(path, {literal(self.path)})"


def _with_domain_hierarchy(
    sites: DataFrame, multi_label_suffixes: Collection[str]
) -> DataFrame:
    """Add ``suffix`` and ``domain``. IP addresses are their own domain and share one suffix."""
    depths = sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}, reverse=True
    )
    known_suffixes = literal_list(sorted(multi_label_suffixes))
    depth_exprs = [
        f"IF(substring_index(site, '.', -{n}) IN ({known_suffixes}), {n}, NULL)"
        for n in depths
    ]
    depth = f"coalesce({', '.join([*depth_exprs, '1'])})"
    is_ip_address = "site RLIKE '^[0-9.]+$' OR startswith(site, '[')"
    return with_columns(
        sites,
        suffix=f"IF({is_ip_address}, '(address)', substring_index(site, '.', -{depth}))",
        domain=f"IF({is_ip_address}, site, substring_index(site, '.', -{depth} - 1))",
    )


def _count_labels(
    labels: DataFrame, multi_label_suffixes: Collection[str]
) -> DataFrame:
    """Return one row per site with labelled and bad page counts at each level of its hierarchy."""
    count_exprs = ("count(is_bad) AS site_pages", "count_if(is_bad) AS site_bad")
    sites = aggregate(labels, [f"{_SITE_SQL} AS site"], *count_exprs)
    counts = sites = durable(_with_domain_hierarchy(sites, multi_label_suffixes))
    for level, join_keys in (("domain", ["suffix", "domain"]), ("suffix", ["suffix"])):
        sum_exprs = (
            f"sum(site_pages) AS {level}_pages",
            f"sum(site_bad) AS {level}_bad",
        )
        counts = counts.join(
            aggregate_skew_safe(sites, join_keys, *sum_exprs), join_keys
        )
    n_pages, n_bad = sites.selectExpr("sum(site_pages)", "sum(site_bad)").first()
    return with_columns(
        durable(counts), corpus_pages=f"{n_pages or 0}L", corpus_bad=f"{n_bad or 0}L"
    )


def _intraclass_correlation(level: str, parent: str) -> str:
    """Build SQL for the method-of-moments intraclass correlation of ``level`` within ``parent``.

    The estimate compares the dispersion of groups around their parent's rate with the dispersion
    expected by chance. Rows are sites, so each is weighted by its share of its group's pages.
    """
    n_pages = f"{level}_pages"
    parent_rate = f"({parent}_bad / {parent}_pages)"
    observed_dispersion = f"pow({level}_bad - {n_pages} * {parent_rate}, 2) / ({n_pages} * {parent_rate} * (1 - {parent_rate}))"
    expected_dispersion = f"(1 - {n_pages} / {parent}_pages)"
    is_informative = f"site_pages > 0 AND {parent}_bad BETWEEN 1 AND {parent}_pages - 1"

    def weighted_sum(term: str) -> str:
        return f"sum(IF({is_informative}, site_pages / {n_pages} * ({term}), 0))"

    excess = weighted_sum(f"{observed_dispersion} - {expected_dispersion}")
    max_excess = weighted_sum(f"({n_pages} - 1) * {expected_dispersion}")
    return f"try_divide({excess}, {max_excess})"


def _estimate_prior_strengths(counts: DataFrame) -> dict[str, float]:
    """Estimate each level's prior strength in pages, using the minimum if no group has siblings."""
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    correlations = counts.selectExpr(
        *(_intraclass_correlation(*levels) for levels in _PARENT_LEVELS.items())
    ).first()
    return {
        level: (
            min_strength
            if rho is None
            else max(min_strength, 1 / max(rho, 1 / (max_strength + 1)) - 1)
        )
        for level, rho in zip(_PARENT_LEVELS, correlations, strict=True)
    }


def compute_host_reputation(
    labels: DataFrame,
    credibility: float = 0.95,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return one row per ``site`` in ``labels`` (``url``, ``is_bad``; null means unlabelled).

    ``bad_rate`` is the posterior mean. ``bad_rate_bound`` is a lower bound that the true rate
    exceeds with probability of about ``credibility``, computed with the Wilson approximation of the
    beta posterior's quantile.
    """
    counts = _count_labels(labels, multi_label_suffixes)
    prior_strengths = _estimate_prior_strengths(counts)

    # Update each level only with the pages outside its child level, to avoid double counting.
    rate = "((corpus_bad + 1) / (corpus_pages + 2))"
    for level, child in (("suffix", "domain"), ("domain", "site"), ("site", None)):
        n_bad = f"{level}_bad - {child}_bad" if child else "site_bad"
        n_pages = f"{level}_pages - {child}_pages" if child else "site_pages"
        weight = f"({literal(prior_strengths[level])} + {n_pages})"
        rate = f"(({literal(prior_strengths[level])} * {rate} + {n_bad}) / {weight})"

    z = literal(NormalDist().inv_cdf(credibility))
    margin = f"{z} * sqrt(weight * bad_rate * (1 - bad_rate) + {z} * {z} / 4)"
    lower_bound = (
        f"(weight * bad_rate + {z} * {z} / 2 - {margin}) / (weight + {z} * {z})"
    )
    return with_columns(counts, bad_rate=rate, weight=weight).selectExpr(
        "site",
        "domain",
        "suffix",
        "site_pages AS labelled_pages",
        "site_bad AS bad_pages",
        "bad_rate",
        f"{lower_bound} AS bad_rate_bound",
    )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    credibility: float = 0.95,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` to pages.

    The longest matching rule takes precedence, with ties resolved in favour of blocking. If no rule
    matches, a page is blocked when its host's lower bound exceeds ``max_bad_rate``. See
    ``compute_host_reputation`` for the schema of ``labels``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path from
    there to the next ``?`` or ``#``, with no length limit. Both are empty if ``url`` is null or has
    no ``://``, and such pages share one reputation. If there are no labels, only rules can block a
    page. Duplicate rows are preserved and empty ``pages`` gives empty output. Other columns pass
    through, including nulls, but output columns overwrite existing columns of the same name.

    Labels are pre-aggregated before any shuffle. Pages go through a single join, where adaptive
    query execution splits partitions skewed by a hot host.
    """
    unlabelled = pages.selectExpr("url", "BOOLEAN(NULL) AS is_bad")
    observations = labels.select("url", "is_bad").unionByName(unlabelled)
    reputation_col = unique_column_name(pages, "standing")
    reputations = compute_host_reputation(
        observations, credibility, multi_label_suffixes
    ).selectExpr(f"struct(site, bad_rate, bad_rate_bound) AS {reputation_col}")
    site_col = unique_column_name(pages, "site")
    pages = with_columns(pages, host=_HOST_SQL, path=_PATH_SQL, **{site_col: _SITE_SQL})

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_names = [
        f"IF({rule.fits}, {literal(rule.name)}, NULL)" for rule in sorted_rules
    ]
    rule_verdicts = [
        f"IF({rule.fits}, {literal(rule.verdict)}, NULL)" for rule in sorted_rules
    ]
    reputation_verdict = f"IF({reputation_col}.bad_rate_bound > {literal(max_bad_rate)}, 'block', 'allow')"
    return with_columns(
        pages.join(
            reputations, pages[site_col] == reputations[reputation_col]["site"], "left"
        ),
        rule=f"coalesce({', '.join([*rule_names, 'STRING(NULL)'])})",
        verdict=f"coalesce({', '.join([*rule_verdicts, reputation_verdict])})",
        bad_rate=f"{reputation_col}.bad_rate",
        bad_rate_bound=f"{reputation_col}.bad_rate_bound",
    ).drop(site_col, reputation_col)
