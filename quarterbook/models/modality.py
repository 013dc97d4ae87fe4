"""Predict an insurer's modality from the accounts it uses.

The model is Bernoulli naive Bayes. It consists only of counts, so an insurer can be held out by
subtracting one. This gives leave-one-out predictions for the cost of a single fit, so a
prediction that contradicts the registry is worth reviewing.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log,
    struct,
)

from quarterbook.functions.accounts import account_code
from quarterbook.operators.cleaning import canonicalize_keys
from quarterbook.operators.joins import join_skewed
from quarterbook.operators.registry import deduplicate_registry
from quarterbook.schemas import KEY
from quarterbook.scratch import checkpoint

SMOOTHING = 0.5


def _account_usage(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each insurer's distinct accounts and label. A missing account is its own feature."""
    account = coalesce(account_code(), lit("")).alias("account")
    labels = deduplicate_registry(registry).select(
        KEY, col("modality").alias("known_modality")
    )
    usage = canonicalize_keys(ledger).select(KEY, account).distinct()
    return join_skewed(usage, labels, [KEY], "left")


def _log_likelihoods(usage: DataFrame, insurers: DataFrame) -> DataFrame:
    """Compute the ``used`` and ``unused`` log-likelihoods for each account and modality.

    Each pair has two rows: ``own`` = 0 for insurers outside the modality, and ``own`` = 1 with
    leave-one-out counts for its members.
    """
    class_sizes = (
        insurers.dropna().groupBy(col("known_modality").alias("modality")).count()
    )
    modalities = class_sizes.agg(
        collect_list(struct("modality", col("count").alias("size")))
    )
    usage_counts = usage.groupBy(
        "account", col("known_modality").alias("modality")
    ).agg(F.count("*").alias("users"))
    grid = (
        usage_counts.select("account")
        .distinct()
        .select("account", inline(modalities.scalar()))
        .join(usage_counts, ["account", "modality"], "left")
        .fillna({"users": 0})
        .withColumn("own", explode(lit([0, 1])))
        .withColumn("others", col("size") - col("own"))
    )
    counts = {"used": col("users") - col("own"), "unused": col("others") - col("users")}
    smoothed_size = col("others") + 2 * SMOOTHING
    return grid.filter(col("others") > 0).withColumns(
        {
            name: log((greatest(count, lit(0)) + SMOOTHING) / smoothed_size)
            for name, count in counts.items()
        }
    )


def _posteriors(usage: DataFrame, likelihoods: DataFrame) -> DataFrame:
    """Compute the posterior probability (``confidence``) of each modality for each insurer.

    Scores start from a baseline with no accounts used and are adjusted for each account in use,
    so the cost scales with actual usage rather than with insurers times all accounts.
    """
    baselines = likelihoods.groupBy("modality", "own").agg(
        (log(F.max("others")) + F.sum("unused")).alias("baseline")
    )
    matches_membership = col("own") == col("modality").eqNullSafe(
        col("known_modality")
    ).cast("int")
    evidence = (
        join_skewed(usage, likelihoods, ["account"])
        .filter(matches_membership)
        .groupBy(KEY, "modality", "own")
        .agg(F.sum(col("used") - col("unused")).alias("evidence"))
    )
    scores = join_skewed(evidence, baselines, ["modality", "own"])
    score = col("baseline") + col("evidence")
    insurer_window = Window.partitionBy(KEY)
    odds = scores.withColumn("odds", exp(score - F.max(score).over(insurer_window)))
    # Round so that floating-point summation order does not affect the result.
    confidence = F.round(col("odds") / F.sum("odds").over(insurer_window), 6)
    return odds.select(KEY, "modality", confidence.alias("confidence"))


def predict_modalities(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the known modality, predicted modality and confidence per insurer in the ledger."""
    usage = checkpoint(_account_usage(ledger, registry))
    insurers = usage.select(KEY, "known_modality").distinct()
    posteriors = _posteriors(usage, checkpoint(_log_likelihoods(usage, insurers)))
    best = posteriors.groupBy(KEY).agg(
        F.max(struct("confidence", "modality")).alias("best")
    )
    return insurers.join(best, KEY, "left").select(
        *insurers.columns,
        col("best.modality").alias("predicted_modality"),
        "best.confidence"
    )
