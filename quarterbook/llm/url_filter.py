"""Allow or block pages using explicit URL rules, falling back to host reputation."""

import string
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from quarterbook.llm.documents import text_or_empty
from quarterbook.llm.host_reputation import COMPOUND_SUFFIXES, compute_host_reputation
from quarterbook.operators.joins import join_skewed

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url_col: str) -> Column:
    """Extract the host after the first ``://``, lowercasing A-Z. Empty if there is no host."""
    host = regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url_col: str) -> Column:
    """Extract the path, without the query or fragment. Empty if there is no host."""
    return regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, 2)


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest match on ``host`` and ``path`` as a (rule, verdict) struct, or null."""
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != "block", rule)
    ):
        if rules[rule] not in ("allow", "block"):
            raise ValueError(f"The rule {rule} must allow or block")
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        cases.append(
            when(host_matches & col("path").startswith(slash + path), rule_struct)
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Assign each page a ``verdict`` of ``allow`` or ``block`` based only on its URL.

    ``outcomes`` holds labelled pages, with a ``url`` and a ``bad`` flag; they need not appear in
    ``pages``. A host is blocked if its rate of bad pages exceeds ``max_bad_rate`` with the given
    posterior ``confidence``; see :func:`~quarterbook.llm.host_reputation.compute_host_reputation`.

    ``rules`` are manual overrides, such as ``{"example.org/ads/": "block"}``. A rule matches its
    host and all subdomains by path prefix. The longest matching ``rule`` takes precedence, and
    ties resolve to ``block``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and
    ``bad_rate_floor``. A URL that is null or lacks ``://`` has an empty host and path, and the
    empty host is scored like any other. Null labels are ignored, and without labels only rules
    can block. Duplicate rows are preserved in ``pages`` and counted each time in ``outcomes``.
    """
    url_parts = pages.select(id_col, extract_host(url_col), extract_path(url_col)).toDF(
        "page_id", "host", "path"
    )
    urls = url_parts.withColumn("ruling", _longest_matching_rule(rules or {}))
    labelled = outcomes.select(
        extract_host("url").alias("host"), col("bad").cast("boolean")
    )
    all_hosts = labelled.unionByName(urls.select("host"), allowMissingColumns=True)
    scored = join_skewed(
        urls, compute_host_reputation(all_hosts, confidence, suffixes), ["host"]
    )
    host_verdict = when(col("bad_rate_floor") > max_bad_rate, "block").otherwise(
        "allow"
    )
    verdict = coalesce("ruling.verdict", host_verdict).alias("verdict")
    return scored.select(
        *url_parts.columns, "ruling.rule", verdict, "bad_rate", "bad_rate_floor"
    )
