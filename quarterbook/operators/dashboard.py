"""KPIs and rankings over the expense fact table and the insurer dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline_outer,
    lit,
    percentile_approx,
    row_number,
    sort_array,
    struct,
)

from quarterbook.functions.numbers import coalesce_zero, safe_divide, sum_money
from quarterbook.operators.ranking import top_rows
from quarterbook.operators.warehouse import (
    join_fact_dimension,
    filter_latest_period,
    merge_totals,
    quarterly_totals,
    totals_by,
)
from quarterbook.schemas import KEY, PERIOD_COLUMNS, STATEMENT_KEY
from quarterbook.scratch import checkpoint

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def insurer_totals(expenses: DataFrame) -> DataFrame:
    """Aggregate expenses by insurer to produce the ``totals`` input for KPIs and rankings."""
    return totals_by(expenses, KEY)


def _totals_by_attribute(
    totals: DataFrame, insurers: DataFrame, attribute: str
) -> DataFrame:
    return merge_totals(totals.join(insurers, KEY), attribute).select(
        attribute,
        "total",
        safe_divide(col("total"), col("amounts")).alias("mean_amount"),
    )


def expense_kpis(totals: DataFrame) -> DataFrame:
    """Return one row with ``grand_total`` and ``line_mean``, both zero if there are no amounts."""
    return merge_totals(totals).select(
        coalesce_zero("total").alias("grand_total"),
        coalesce(safe_divide(col("total"), col("amounts")), lit(0.0)).alias(
            "line_mean"
        ),
    )


def top_by_total(totals: DataFrame, insurers: DataFrame, n: int = 5) -> DataFrame:
    """Group insurers by legal name and return the top ``n`` names by total."""
    name_totals = _totals_by_attribute(totals, insurers, "legal_name").select(
        "legal_name", "total"
    )
    return top_rows(name_totals, [desc("total"), "legal_name"], n)


def top_by_mean(totals: DataFrame, insurers: DataFrame, n: int = 5) -> DataFrame:
    """Group insurers by legal name and return the top ``n`` names by mean line amount."""
    name_means = _totals_by_attribute(totals, insurers, "legal_name").drop("total")
    return top_rows(name_means, [desc("mean_amount"), "legal_name"], n)


def top_lines(expenses: DataFrame, insurers: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` largest expense lines of known insurers, breaking ties by lowest ``id``.

    The n-th highest per-insurer maximum is a lower bound for the result. Filtering on it first
    leaves few lines to join to the dimension and avoids shuffling the fact table.
    """
    max_amounts = expenses.groupBy(KEY).agg(F.max("amount").alias("peak")).dropna()
    top_insurers = (
        max_amounts.join(insurers, KEY, "left_semi").orderBy(desc("peak")).take(n)
    )
    if top_insurers and len(top_insurers) == n:
        expenses = expenses.filter(col("amount") >= top_insurers[-1].peak)
    lines = join_fact_dimension(expenses, insurers).select("id", "legal_name", "amount")
    return top_rows(lines, [desc("amount"), "id"], n)


def build_kpi_summary(
    expenses: DataFrame, insurers: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` names with overall KPIs, or one row at position 0 if there are none."""
    totals = checkpoint(insurer_totals(expenses))
    ranking = top_by_total(totals, insurers, n).agg(collect_list(struct("*")))
    kpis = expense_kpis(totals).withColumns(
        {
            "insurer_count": insurers.agg(count("*")).scalar(),
            "ranking": ranking.scalar(),
        }
    )
    return kpis.select(
        inline_outer(sort_array("ranking")), "grand_total", "line_mean", "insurer_count"
    ).fillna({"position": 0})


def latest_year_state_ranking(expenses: DataFrame, insurers: DataFrame) -> DataFrame:
    """Rank states by latest-year total. The unpartitioned window holds only one row per state."""
    totals = insurer_totals(filter_latest_period(expenses, "year"))
    state_totals = _totals_by_attribute(totals, insurers, "state")
    position = row_number().over(Window.orderBy(desc("total"), "state"))
    return state_totals.select("state", "total", position.alias("position"))


def build_expense_cube(expenses: DataFrame, insurers: DataFrame) -> DataFrame:
    """Build an expense cube over state and modality at quarterly, yearly and all-time grain.

    Periods are rolled up per insurer first. Each insurer has one state and one modality, so the
    final aggregation can count insurers without a distinct count.
    """
    sums = [F.sum(name).alias(name) for name in ("lines", "amounts", "total")]
    per_insurer = (
        quarterly_totals(expenses)
        .groupingSets([[*STATEMENT_KEY], [KEY, "year"], [KEY]], *STATEMENT_KEY)
        .agg(*sums)
        .join(insurers, KEY)
    )
    grouping_sets = [
        [*PERIOD_COLUMNS, *dims]
        for dims in (["state", "modality"], ["state"], ["modality"], [])
    ]
    return per_insurer.groupingSets(
        grouping_sets, "state", "modality", *PERIOD_COLUMNS
    ).agg(
        F.sum("lines").alias("lines"),
        count("*").alias("insurers"),
        sum_money("total").alias("total"),
        safe_divide(F.sum("total"), F.sum("amounts")).alias("line_mean"),
    )


def amount_quantiles(
    expenses: DataFrame, insurers: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate amount quantiles by state and year, with a relative rank error of ``1 / accuracy``."""
    lines = join_fact_dimension(expenses.filter(col("amount").isNotNull()), insurers)
    aggregated = lines.groupBy("state", "year").agg(
        count("*").alias("amounts"),
        percentile_approx("amount", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return aggregated.withColumns(quantile_columns).drop("quantiles")
