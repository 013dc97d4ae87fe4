"""Empirical-Bayes host reputation, estimated from pages labelled good or bad.

The model is hierarchical: a host's bad-page rate is drawn from a beta distribution centred on its
registered domain's rate, the domain's on its suffix's, and the suffix's on the global rate. The
prior strength at each level is estimated from the data. Hosts with few labels are shrunk towards
their parent's rate, while hosts with many labels stay close to their observed rate.
"""

import math
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    regexp_replace,
    sqrt,
    substring_index,
    when,
)

from quarterbook.llm import beta
from quarterbook.operators.joins import join_skewed
from quarterbook.scratch import materialize

# Common multi-label public suffixes. Any top-level domain also counts as a suffix.
COMPOUND_SUFFIXES = tuple(
    """com.ar com.au net.au org.au com.br gov.br org.br com.cn co.in co.jp co.kr com.mx co.nz com.tr
    ac.uk co.uk gov.uk org.uk co.za""".split()
)

# Prior strength as a pseudo-count of pages. The default applies when there is too little data.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 200.0
DEFAULT_STRENGTH = 10.0

_ANCESTORS = ("domain", "suffix", "root")


def with_domain_and_suffix(
    hosts: DataFrame, suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Add the registered ``domain`` and the public ``suffix`` of each ``host``.

    User info, port and a trailing dot are ignored. An IP address is its own domain, with an empty
    suffix.
    """
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    is_ip_address = hostname.rlike(r"^(\d+(\.\d+){3}|\[.*\])\z")
    suffix_depth = lit(1)
    for depth in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_known_suffix = substring_index(hostname, ".", -depth).isin(*suffixes)
        suffix_depth = when(is_known_suffix, depth).otherwise(suffix_depth)

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    domain = when(is_ip_address, hostname).otherwise(get_last_labels(suffix_depth + 1))
    suffix = when(is_ip_address, "").otherwise(get_last_labels(suffix_depth))
    return hosts.withColumns({"domain": domain, "suffix": suffix})


def _estimate_prior_strength(nodes: DataFrame, parent_col: str) -> float:
    """Estimate prior strength by the method of moments, from overdispersion among siblings."""
    parent_stats = (
        nodes.filter("n > 0")
        .groupBy(parent_col)
        .agg(
            expr("count(*) - 1 AS freedom"),
            expr("sum(bad * bad / n) - sum(bad) * sum(bad) / sum(n) AS scatter"),
            expr("sum(bad) / sum(n) * (1 - sum(bad) / sum(n)) AS variance"),
            expr("sum(n) - sum(n * n) / sum(n) AS spread"),
        )
    )
    overdispersion, max_overdispersion = parent_stats.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (spread - freedom))"
    ).first()
    if not max_overdispersion or max_overdispersion < 1:
        return DEFAULT_STRENGTH
    strength = (
        max_overdispersion / overdispersion - 1 if overdispersion > 0 else MAX_STRENGTH
    )
    return round(min(max(strength, MIN_STRENGTH), MAX_STRENGTH), 6)


def beta_lower_bound(mean: Column, strength: Column, confidence: float) -> Column:
    """Return a lower bound that a beta variable exceeds with probability at least ``confidence``.

    Uses the tighter of Cantelli's bound and the sub-Gaussian bound of Marchal and Arbel (2017).
    Both hold for any shape parameters.
    """
    cantelli = mean * (1 - mean) * confidence / (1 - confidence)
    sub_gaussian = lit(-math.log1p(-confidence) / 2)
    return greatest(
        mean - sqrt(least(cantelli, sub_gaussian) / (strength + 1)), lit(0.0)
    )


def beta_lower_quantile(mean: Column, strength: Column, confidence: float) -> Column:
    """Return the quantile that a beta variable exceeds with probability ``confidence``.

    The search starts at :func:`beta_lower_bound`.
    """

    @arrow_udf("double")
    def quantile(a: pa.Array, b: pa.Array, lower_bound: pa.Array) -> pa.Array:
        arrays = (
            values.to_numpy(zero_copy_only=False) for values in (a, b, lower_bound)
        )
        return pa.array(beta.beta_quantiles(1 - confidence, *arrays))

    lower_bound = beta_lower_bound(mean, strength, confidence)
    return quantile(mean * strength, (1 - mean) * strength, lower_bound)


def compute_host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Score every ``host`` in a table of pages whose ``bad`` flag is true, false or null.

    Returns ``host``, its number of ``labelled`` pages, the posterior mean ``bad_rate`` and
    ``bad_rate_floor``, which the true rate exceeds with the given ``confidence``.

    Counts are first aggregated bottom-up. A host is a single draw from its domain regardless of
    its page count, so the prior strength caps its effective sample size. Posteriors are then
    computed top-down, with a leave-one-out prior for each node. Hosts must not be null.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    host_counts = page_labels.groupBy("host").agg(
        F.count("bad").cast("double").alias("n"),
        count_if("bad").cast("double").alias("bad"),
    )
    nodes = with_domain_and_suffix(host_counts, suffixes).withColumn("root", lit(""))
    levels = []
    for depth, parent_col in enumerate(_ANCESTORS):
        nodes = materialize(nodes)
        strength = _estimate_prior_strength(nodes, parent_col)
        discount = (strength + 1) / (strength + col("n"))
        nodes = nodes.withColumns(
            {"n_up": discount * col("n"), "bad_up": discount * col("bad")}
        )
        levels.append((nodes, parent_col, strength))
        nodes = nodes.groupBy(*_ANCESTORS[depth:]).agg(
            F.sum("n_up").alias("n"), F.sum("bad_up").alias("bad")
        )

    posteriors = nodes.withColumns({"alpha": col("bad") + 1, "total": col("n") + 2})
    for nodes, parent_col, strength in reversed(levels):
        prior_mean = (col("alpha") - col("bad_up")) / (col("total") - col("n_up"))
        posteriors = join_skewed(
            nodes, posteriors.select(parent_col, "alpha", "total"), [parent_col]
        ).withColumns(
            {"alpha": strength * prior_mean + col("bad"), "total": strength + col("n")}
        )
    rate = col("alpha") / col("total")
    return posteriors.select(
        "host",
        col("n").cast("bigint").alias("labelled"),
        F.round(rate, 9).alias("bad_rate"),
        F.round(beta_lower_quantile(rate, col("total"), confidence), 9).alias(
            "bad_rate_floor"
        ),
    )
