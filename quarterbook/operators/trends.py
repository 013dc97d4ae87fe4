"""Expense trends per insurer.

All windows run over quarterly totals, so window partition size is bounded by the number of
quarters, regardless of how many expense lines an insurer has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    first,
    lead,
    when,
)

from quarterbook.functions.numbers import safe_divide, sum_money
from quarterbook.functions.periods import period_index, quarter_of, year_of
from quarterbook.operators.joins import join_skewed
from quarterbook.operators.ranking import rank_rows
from quarterbook.operators.warehouse import quarterly_totals
from quarterbook.schemas import KEY, PERIOD_COLUMNS, STATEMENT_KEY, TOTAL_TYPE


def _lagged_total(quarters: int) -> Column:
    """Return the insurer's total exactly ``quarters`` calendar quarters ago, or null if missing."""
    lag_window = (
        Window.partitionBy(KEY)
        .orderBy(period_index())
        .rangeBetween(-quarters, -quarters)
    )
    return first("total").over(lag_window)


def _latest_period_index(expenses: DataFrame) -> Column:
    return expenses.select(F.max(period_index())).scalar()


def quarterly_flows_from_ytd(expenses: DataFrame) -> DataFrame:
    """Derive each quarter's ``flow`` by differencing consecutive year-to-date totals."""
    totals = quarterly_totals(expenses).withColumn("before", _lagged_total(1))
    previous_ytd = when(col("quarter") == 1, 0).otherwise(col("before"))
    return totals.select(
        *STATEMENT_KEY,
        "total",
        (col("total") - previous_ytd).cast(TOTAL_TYPE).alias("flow")
    )


def yearly_growth(expenses: DataFrame, insurers: DataFrame) -> DataFrame:
    """Compare quarterly totals year over year; ``growth`` requires a positive prior-year total."""
    totals = quarterly_totals(expenses).withColumn("previous_total", _lagged_total(4))
    previous = col("previous_total")
    growth = when(previous > 0, safe_divide(col("total") - previous, previous))
    return totals.join(insurers, KEY).select(
        *STATEMENT_KEY, "legal_name", "total", "previous_total", growth.alias("growth")
    )


def missing_quarters(expenses: DataFrame) -> DataFrame:
    """Find reporting gaps between each insurer's first quarter and the table's latest quarter."""
    filed_periods = expenses.select(KEY, period_index().alias("filed")).distinct()
    period_window = Window.partitionBy(KEY).orderBy("filed")
    intervals = filed_periods.withColumn("resumed", lead("filed").over(period_window))
    gap_start = col("filed") + 1
    gap_end = coalesce("resumed", _latest_period_index(expenses) + 1)
    gaps = intervals.select(
        KEY,
        year_of(gap_start).alias("from_year"),
        quarter_of(gap_start).alias("from_quarter"),
        (gap_end - gap_start).cast("int").alias("quarters"),
        col("resumed").isNull().alias("ongoing"),
    )
    return gaps.filter(col("quarters") > 0)


def often_above_average(
    expenses: DataFrame, quarters: int = 3, min_quarters: int = 2
) -> DataFrame:
    """Find insurers above the mean in at least ``min_quarters`` of the table's last ``quarters``."""
    recent = expenses.filter(period_index() > _latest_period_index(expenses) - quarters)
    totals = quarterly_totals(recent.dropna(subset=[*PERIOD_COLUMNS, "amount"]))
    market_totals = totals.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("total").alias("market_total"), count("*").alias("market_size")
    )
    # Broadcast market totals (one row per quarter). Multiply to keep the mean comparison exact.
    is_above_mean = col("total") * col("market_size") > col("market_total")
    with_market = totals.join(broadcast(market_totals), list(PERIOD_COLUMNS))
    insurer_stats = with_market.groupBy(KEY).agg(
        count_if(is_above_mean).cast("int").alias("quarters_above"),
        sum_money("total").alias("total"),
    )
    return insurer_stats.filter(col("quarters_above") >= min_quarters)


def growth_outliers(
    expenses: DataFrame, insurers: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find quarter-over-quarter ratios more than ``iqr_multiplier`` IQRs outside peer quartiles.

    Peers share a modality and quarter. Exact quartiles are computed from a distributed ranking.
    """
    peer_columns = ["modality", *PERIOD_COLUMNS]
    totals = quarterly_totals(expenses).withColumn("before", _lagged_total(1))
    ratios = (
        totals.filter((col("total") > 0) & (col("before") > 0))
        .join(insurers, KEY)
        .select(
            *STATEMENT_KEY,
            "modality",
            safe_divide(col("total"), col("before")).alias("ratio")
        )
    )
    ranked = rank_rows(ratios, ["ratio", KEY], peer_columns)

    def quartile(number: int) -> Column:
        at_or_above_quartile = col("position") * 4 >= col("group_size") * number
        return F.min(when(at_or_above_quartile, col("ratio")))

    quartiles = ranked.groupBy(*peer_columns).agg(
        quartile(1).alias("low_quartile"), quartile(3).alias("high_quartile")
    )
    low = col("low_quartile")
    high = col("high_quartile")
    margin = (high - low) * iqr_multiplier
    with_quartiles = join_skewed(ranked, quartiles, peer_columns)
    return with_quartiles.filter(
        ~col("ratio").between(low - margin, high + margin)
    ).select(*ratios.columns, low, high)
