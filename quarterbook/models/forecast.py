"""Forecast each insurer's next year-to-date total.

Totals are cumulative within a year, so the model uses the log run rate: the log of the total
divided by the number of quarters it covers. An insurer's rate is projected from its last filing
using the market's average quarter-over-quarter change for each quarter of the year.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    element_at,
    exp,
    first,
    get,
    greatest,
    lit,
    log,
    max_by,
    sequence,
    size,
    sort_array,
    when,
)

from quarterbook.functions.periods import period_index, quarter_of, year_of
from quarterbook.operators.warehouse import quarterly_totals
from quarterbook.schemas import KEY
from quarterbook.scratch import checkpoint


@dataclass(frozen=True)
class ForecastSettings:
    """Hyperparameters of the forecast model."""

    # Quarter-over-quarter changes beyond this factor are excluded from the market trend.
    market_step_limit: float = 1.25
    # A rate that differs from the rolling median by more than this factor counts as a data error.
    outlier_limit: float = 2.0
    # Window size of the rolling median, including the latest filing.
    recent_filings: int = 3
    # Maximum number of quarters over which the market trend is extrapolated.
    trend_quarters: int = 4


def _run_rates(expenses: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Compute each positive total's quarter-over-quarter ``step`` and outlier-adjusted ``level``.

    Neither looks ahead, so filtering out later quarters leaves them unchanged.
    """
    rates = (
        quarterly_totals(expenses)
        .filter(col("total") > 0)
        .withColumns(
            {"index": period_index(), "rate": log("total") - log("quarter")},
        )
    )
    window = Window.partitionBy(KEY).orderBy("index")
    window_size = settings.recent_filings
    recent_rates = sort_array(
        collect_list("rate").over(window.rowsBetween(1 - window_size, 0))
    )
    with_stats = rates.withColumns(
        {
            "step": col("rate") - first("rate").over(window.rangeBetween(-1, -1)),
            "usual": when(
                size(recent_rates) == window_size, get(recent_rates, window_size // 2)
            ),
        }
    )
    is_outlier = F.abs(col("rate") - col("usual")) > math.log(settings.outlier_limit)
    level = when(is_outlier, col("usual")).otherwise(col("rate"))
    return with_stats.select(
        KEY, "quarter", "index", "total", "step", level.alias("level")
    )


def _predict(
    rates: DataFrame, target_index: int, output_col: str, settings: ForecastSettings
) -> DataFrame:
    """Predict each insurer's total for period ``target_index`` using only earlier quarters."""
    history = rates.filter(col("index") < target_index)
    inliers = history.filter(F.abs("step") < math.log(settings.market_step_limit))
    steps = [
        avg(when(col("quarter") == quarter, col("step"))) for quarter in (1, 2, 3, 4)
    ]
    market_steps = inliers.agg(array(*(coalesce(step, lit(0.0)) for step in steps)))
    latest_levels = history.groupBy(KEY).agg(
        F.max("index").alias("index"), max_by("level", "index").alias("level")
    )
    start_index = greatest("index", lit(target_index - settings.trend_quarters))
    forecast_periods = sequence(start_index + 1, lit(target_index))
    rate = aggregate(
        forecast_periods,
        col("level"),
        lambda level, index: level + element_at(col("market"), quarter_of(index)),
    )
    total = exp(rate) * quarter_of(lit(target_index))
    return latest_levels.withColumn("market", market_steps.scalar()).select(
        KEY, F.round(total, 2).alias(output_col)
    )


def forecast_totals(
    expenses: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast the next quarter for each insurer with a positive total in the latest quarter.

    ``backtest`` is the same model's prediction for the latest quarter, with that quarter held out.
    """
    latest_index = expenses.agg(F.max(period_index())).first()[0] or 0
    rates = checkpoint(_run_rates(expenses, settings))
    current = rates.filter(col("index") == latest_index).select(
        KEY,
        year_of(lit(latest_index + 1)).alias("year"),
        quarter_of(lit(latest_index + 1)).alias("quarter"),
        col("total").alias("latest_total"),
    )
    backtested = current.join(
        _predict(rates, latest_index, "backtest", settings), KEY, "left"
    )
    return backtested.join(_predict(rates, latest_index + 1, "forecast", settings), KEY)
