"""Insurer registry operators: current state, change history and upserts into the dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lag,
    lead,
    lit,
    max_by,
    nullif,
    posexplode,
    row_number,
    sort_array,
    struct,
    trim,
    unix_date,
    when,
)

from quarterbook.functions.numbers import sum_money
from quarterbook.functions.periods import period_index, period_index_of
from quarterbook.operators.cleaning import canonicalize_keys, fill_defaults
from quarterbook.operators.ranking import first_per_key, rank_rows
from quarterbook.operators.warehouse import quarterly_totals
from quarterbook.schemas import ATTRIBUTES, KEY, PERIOD_COLUMNS, UNKNOWN_DEFAULTS


def deduplicate_registry(registry: DataFrame) -> DataFrame:
    """Deduplicate a raw registry by key, keeping the attributes of the first row."""
    normalized = canonicalize_keys(registry).select(KEY, "row_no", *ATTRIBUTES)
    return first_per_key(normalized, [KEY], ["row_no"]).drop("row_no")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows with the latest ``snapshot_date``."""
    latest_date = snapshots.select(F.max("snapshot_date")).scalar()
    return snapshots.filter(col("snapshot_date") == latest_date)


def combine_snapshot_files(snapshot: DataFrame) -> DataFrame:
    """Combine one snapshot's files into a raw registry, renumbering ``row_no`` across files."""
    ranked = rank_rows(snapshot, ["file_name", "row_no"])
    return ranked.select(col("position").alias("row_no"), KEY, *ATTRIBUTES)


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate by key and ``snapshot_date``, keeping the first row in file and row order."""
    return first_per_key(
        canonicalize_keys(snapshots), [KEY, "snapshot_date"], ["file_name", "row_no"]
    )


def _snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's sequence number and ``next_date``, in at most one row per day."""
    dates = snapshots.agg(sort_array(collect_set("snapshot_date")).alias("days"))
    numbered = dates.select(
        "days", posexplode("days").alias("snapshot_no", "snapshot_date")
    )
    return numbered.withColumn("next_date", get("days", col("snapshot_no") + 1)).drop(
        "days"
    )


def attribute_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and run of consecutive unchanged snapshots.

    ``valid_to`` is the date of the snapshot that closed the version, or null if it is current.
    """
    calendar = broadcast(_snapshot_calendar(snapshots))
    entries = deduplicate_snapshots(snapshots).join(calendar, "snapshot_date")
    # Gaps and islands: the snapshot number minus the row number is constant within a run.
    attribute_window = Window.partitionBy(KEY, *ATTRIBUTES).orderBy("snapshot_no")
    with_run_ids = entries.withColumn(
        "run", col("snapshot_no") - row_number().over(attribute_window)
    )
    versions = with_run_ids.groupBy(KEY, *ATTRIBUTES, "run").agg(
        F.min("snapshot_date").alias("valid_from"),
        max_by("next_date", "snapshot_no").alias("valid_to"),
    )
    return versions.select(KEY, "valid_from", "valid_to", *ATTRIBUTES)


def _event_struct(
    snapshot_date: Column, event: Column, changed_columns: Column
) -> Column:
    return struct(
        snapshot_date.alias("snapshot_date"),
        event.alias("event"),
        changed_columns.alias("changed_columns"),
    )


def registry_events(snapshots: DataFrame) -> DataFrame:
    """Derive ``joined``, ``left``, ``returned`` and ``changed`` events per insurer and snapshot.

    ``changed_columns`` lists the attributes that differ from the insurer's previous version.
    The first snapshot is the baseline, so its insurers get no ``joined`` event.
    """
    history_window = Window.partitionBy(KEY).orderBy("valid_from")
    versions = attribute_history(snapshots).withColumn(
        "before", lag(struct("valid_to", *ATTRIBUTES)).over(history_window)
    )
    previous = col("before")
    valid_from = col("valid_from")
    start_event = (
        when(previous["valid_to"] == valid_from, "changed")
        .when(previous.isNotNull(), "returned")
        .otherwise("joined")
    )
    changed_columns = [
        when(previous.isNotNull() & ~previous[name].eqNullSafe(col(name)), name)
        for name in ATTRIBUTES
    ]
    # A version immediately followed by another produces a "changed" event, not a "left" event.
    left_on = nullif(col("valid_to"), lead("valid_from").over(history_window))
    boundary_events = array(
        _event_struct(valid_from, start_event, array_compact(array(*changed_columns))),
        _event_struct(col("left_on"), lit("left"), array()),
    )
    events = versions.withColumn("left_on", left_on).select(
        KEY, inline(boundary_events)
    )
    first_snapshot_date = snapshots.select(F.min("snapshot_date")).scalar()
    return events.filter(col("snapshot_date") > first_snapshot_date)


def point_in_time_state_totals(expenses: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate expenses by quarter and the insurer's last registered state as of quarter end.

    Both sides are first reduced to one row per insurer and date to keep the range join small.
    """
    snapshot_period = period_index_of(col("snapshot_date"))
    state_intervals = deduplicate_snapshots(snapshots).select(
        col(KEY).alias("registered_id"),
        "state",
        snapshot_period.alias("since"),
        lead(snapshot_period)
        .over(Window.partitionBy(KEY).orderBy("snapshot_date"))
        .alias("until"),
    )
    as_of_condition = (
        (col(KEY) == col("registered_id"))
        & (col("since") <= period_index())
        & (col("until").isNull() | (period_index() < col("until")))
    )
    totals_with_state = quarterly_totals(expenses).join(
        state_intervals, as_of_condition, "left"
    )
    return (
        totals_with_state.fillna({"state": UNKNOWN_DEFAULTS["state"]})
        .groupBy(*PERIOD_COLUMNS, "state")
        .agg(F.sum("lines").alias("lines"), sum_money("total").alias("total"))
    )


def merge_registry(insurers: DataFrame, registry: DataFrame) -> DataFrame:
    """Upsert a raw registry into the dimension, recording the ``action`` taken for each insurer.

    Registry attributes overwrite even known values. Insurers not in the registry are ``retained``.
    """
    target = insurers.select(KEY, struct(*ATTRIBUTES).alias("stored"))
    source = fill_defaults(deduplicate_registry(registry)).select(
        KEY, struct(*ATTRIBUTES).alias("listed")
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("listed").isNull(), "retained")
        .when(col("listed") == col("stored"), "unchanged")
        .otherwise("updated")
    )
    merged = target.join(source, KEY, "full").select(
        KEY, coalesce("listed", "stored").alias("current"), action.alias("action")
    )
    return merged.select(KEY, "current.*", "action")


def _is_unknown(attribute: str) -> Column:
    return col(attribute).eqNullSafe(UNKNOWN_DEFAULTS.get(attribute))


def _latest_known_values(registry: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return a ``known`` struct per key with the latest known value of each attribute."""
    combined = canonicalize_keys(
        registry.unionByName(snapshots, allowMissingColumns=True)
    )
    # The current registry takes precedence because its date is null and nulls sort first.
    sort_keys = (-unix_date("snapshot_date"), "file_name", "row_no")

    def first_known_value(name: str) -> Column:
        is_known = (trim(name) != "") & ~_is_unknown(name)
        return F.min(when(is_known, struct(*sort_keys, name)))[name].alias(name)

    return combined.groupBy(KEY).agg(
        struct(*map(first_known_value, ATTRIBUTES)).alias("known")
    )


def backfill_dimension(
    insurers: DataFrame, expenses: DataFrame, registry: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Backfill the dimension with orphan fact keys (``added``) and missing attributes (``filled``).

    Each unknown attribute takes the latest known value from the raw registry or any snapshot.
    """
    fact_keys = expenses.select(KEY).distinct()
    all_insurers = insurers.withColumn("added", lit(False)).join(fact_keys, KEY, "full")
    enriched = fill_defaults(all_insurers).join(
        _latest_known_values(registry, snapshots), KEY, "left"
    )
    fill_values = {
        name: when(_is_unknown(name), col("known")[name]) for name in ATTRIBUTES
    }
    filled_columns = (
        when(value.isNotNull(), name) for name, value in fill_values.items()
    )
    return enriched.select(
        KEY,
        *(coalesce(value, name).alias(name) for name, value in fill_values.items()),
        col("added").isNull().alias("added"),
        array_compact(array(*filled_columns)).alias("filled"),
    )
