"""Expense share and market concentration metrics by insurer, legal name and state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, stddev_samp

from quarterbook.functions.numbers import coalesce_zero, safe_divide, sum_money
from quarterbook.operators.joins import join_skewed
from quarterbook.operators.ranking import running_total, top_per_group
from quarterbook.operators.warehouse import quarterly_totals, totals_by
from quarterbook.schemas import KEY, PERIOD_COLUMNS, TOTAL_TYPE

_MARKET = ("state", *PERIOD_COLUMNS)


def top_spenders_by_state(
    expenses: DataFrame, insurers: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` insurers by total expenses for each state and quarter."""
    totals = quarterly_totals(expenses).join(insurers, KEY)
    top_insurers = top_per_group(totals, _MARKET, [desc("total"), KEY], n)
    return top_insurers.select(*_MARKET, "position", KEY, "legal_name", "total")


def compute_market_concentration(expenses: DataFrame, insurers: DataFrame) -> DataFrame:
    """Compute the top five insurers' share and Herfindahl index (``hhi``) per state and quarter."""
    totals = quarterly_totals(expenses).filter(col("total") > 0).join(insurers, KEY)
    markets = totals.groupBy(*_MARKET).agg(
        count("*").alias("insurers"),
        sum_money("total").alias("total"),
        F.sum(F.pow("total", 2)).alias("squares"),
    )
    top_insurers = top_per_group(totals, _MARKET, [desc("total")], 5)
    top_five_totals = top_insurers.groupBy(*_MARKET).agg(
        F.sum("total").alias("top_five")
    )
    return markets.join(top_five_totals, list(_MARKET)).select(
        *_MARKET,
        "insurers",
        "total",
        safe_divide(col("top_five"), col("total")).alias("top5_share"),
        safe_divide(col("squares"), F.pow("total", 2)).alias("hhi"),
    )


def cumulative_shares(expenses: DataFrame, insurers: DataFrame) -> DataFrame:
    """Rank insurers with a positive total, largest first, and compute the cumulative share."""
    totals = totals_by(expenses, KEY).filter(col("total") > 0).join(insurers, KEY)
    spenders = totals.select(KEY, "legal_name", "total")
    return running_total(spenders, [desc("total"), KEY], "total").select(
        *spenders.columns,
        "position",
        col("running_total").cast(TOTAL_TYPE),
        safe_divide(col("running_total"), col("grand_total")).alias("running_share"),
    )


def duplicate_name_shares(insurers: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return insurers with identical legal names, each with its share of that name's total."""
    totals = insurers.join(totals_by(expenses, KEY), KEY, "left").select(
        KEY, "legal_name", coalesce_zero("total").alias("total")
    )
    name_totals = totals.groupBy("legal_name").agg(
        count("*").alias("namesakes"), sum_money("total").alias("name_total")
    )
    share = safe_divide(col("total"), col("name_total"))
    return join_skewed(
        totals, name_totals.filter(col("namesakes") > 1), ["legal_name"]
    ).select(
        KEY, "legal_name", "namesakes", "total", "name_total", share.alias("share")
    )


def expense_stats_by_name_and_state(
    expenses: DataFrame, insurers: DataFrame
) -> DataFrame:
    """Compute quarterly and yearly means and the quarterly standard deviation by name and state."""
    totals = quarterly_totals(expenses.dropna(subset="amount")).join(insurers, KEY)
    per_quarter = totals.groupBy("legal_name", "state", *PERIOD_COLUMNS).agg(
        sum_money("total").alias("spent")
    )
    return per_quarter.groupBy("legal_name", "state").agg(
        count("*").alias("quarters"),
        sum_money("spent").alias("total"),
        safe_divide(F.sum("spent"), count("*")).alias("quarter_mean"),
        safe_divide(F.sum("spent"), count_distinct("year")).alias("year_mean"),
        stddev_samp("spent").alias("quarter_stddev"),
    )
