"""Mix sources to target weights along a time-varying curriculum, using only DataFrame operations.

A source's schedule gives its weight at evenly spaced knots from the start of training to the end,
with linear interpolation in between. The integral of the schedule determines the source's share
of all words, and the integral up to a given time its cumulative demand. Each source is read in
the same shuffled order in every epoch. A document is scheduled at the time when the cumulative
demand reaches its midpoint, and the mix is sorted by that time.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    every,
    explode_outer,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quarterbook.llm.documents import (
    doc_key_columns,
    doc_join_key,
    select_kept_documents,
    materialize_lookup,
    text_or_empty,
)
from quarterbook.operators.joins import join_skewed
from quarterbook.operators.ranking import rank_rows, running_total
from quarterbook.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
_TRAINING_ORDER = ("position", "doc_id", "text_hash", "epoch")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(docs.select(col(source_col).alias("source")).distinct())
    ranked = rank_rows(sources, [asc_nulls_last("source")])
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = ((col("position") - 1) % len(schedules)).cast("int")
    return ranked.select(
        "source", get(schedule_array, schedule_index).alias("schedule")
    )


def _source_join_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_col).alias("source")).alias("origin")


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that row order cannot affect the result. Empty input gives zero."""
    return coalesce(F.sum(value.cast("decimal(38,12)")).cast("double"), lit(0.0))


def _cumulative_integrals(schedule: Column, num_knots: int) -> Column:
    """Integrate a schedule up to each of its knots, assuming unit spacing between knots."""
    areas = (
        (left + right) / 2
        for left, right in pairwise(schedule[i] for i in range(num_knots))
    )
    return array(*accumulate(areas, initial=lit(0.0)))


def _count_knots(schedules: DataFrame) -> int:
    is_valid = forall(
        "schedule", lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    min_knots, max_knots, all_valid, num_duplicates = schedules.agg(
        F.min(F.size("schedule")),
        F.max(F.size("schedule")),
        every(coalesce(is_valid, lit(False))),
        count("*") - count_distinct("origin"),
    ).first()
    if all_valid is None:
        return 2
    if num_duplicates or not all_valid or min_knots != max_knots or min_knots < 2:
        raise ValueError(
            "Give each source one schedule of equally many weights: two or more, >= 0"
        )
    return max_knots


def _with_targets(sources: DataFrame, fraction: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's limit."""
    weight = col("weight")
    limit = max_epochs * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight >= limit
        total_words, capped_words, uncapped_weight = sources.agg(
            _deterministic_sum(col("source_size")),
            _deterministic_sum(when(is_capped, limit)),
            _deterministic_sum(when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (fraction * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn("target", least(words_per_weight * weight, limit))
        words_per_weight = next_estimate


def _with_positions(
    samples: DataFrame, sources: DataFrame, num_knots: int
) -> DataFrame:
    """Add ``position``: the total demand at the time the row's source demand reaches ``due``."""
    rates = [
        try_divide(col("schedule")[i] * col("target"), "weight")
        for i in range(num_knots)
    ]
    total_rates = lit(list(sources.agg(*map(_deterministic_sum, rates)).first()))
    knot = col("knot")
    remaining_area = col("rest")
    elapsed = col("elapsed")

    def get_weight_and_slope(schedule: Column) -> tuple[Column, Column]:
        return schedule[knot], schedule[knot + 1] - schedule[knot]

    area = try_divide("due", "target") * col("weight")
    weight, slope = get_weight_and_slope(col("schedule"))
    discriminant = greatest(weight**2 + 2 * slope * remaining_area, lit(0))
    # Solve weight * t + slope * t^2 / 2 = remaining_area in a form that also works for zero slope.
    root = try_divide(2 * remaining_area, weight + sqrt(discriminant))
    rate, rate_slope = get_weight_and_slope(total_rates)
    demand = (
        _cumulative_integrals(total_rates, num_knots)[knot]
        + rate * elapsed
        + rate_slope * elapsed**2 / 2
    )
    preceding_integrals = F.filter(
        F.slice("integrals", 2, num_knots - 2), lambda integral: integral < area
    )
    return (
        samples.withColumn("knot", F.size(preceding_integrals))
        .withColumn("rest", area - col("integrals")[knot])
        .withColumn("elapsed", root)
        .withColumn("position", F.round(demand).cast("bigint"))
    )


def _sample_documents(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    fraction: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    if fraction < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    weights = col("schedule").cast("array<double>")
    schedules = materialize(schedules.select(_source_join_key("source"), weights))
    num_knots = _count_knots(schedules)
    hashed_docs = materialize(
        doc_sizes.withColumn("lot", xxhash64(lit(seed), "doc_id", "text_hash"))
    )
    ordered_docs = running_total(
        hashed_docs, ["origin", "lot", "doc_id", "text_hash"], "size"
    ).drop("position")
    source_totals = ordered_docs.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.max("running_total").alias("source_end")
    )
    weighted_sources = (
        source_totals.join(schedules, "origin", "left")
        .withColumn("schedule", coalesce("schedule", array_repeat(lit(0.0), num_knots)))
        .withColumn("integrals", _cumulative_integrals(col("schedule"), num_knots))
        .withColumn("weight", element_at("integrals", -1))
    )
    sources = _with_targets(materialize(weighted_sources), fraction, max_epochs)

    size = col("size")
    source_size = col("source_size")
    epoch = col("epoch")
    midpoint = source_size - (col("source_end") - col("running_total")) - size / 2
    num_copies = when(
        size > 0, floor((col("target") - midpoint) / source_size) + 1
    ).otherwise(0)
    epochs = when(col("copies") > 0, sequence(lit(0), col("copies").cast("int") - 1))
    samples = (
        join_skewed(ordered_docs, sources, ["origin"])
        .withColumn("copies", num_copies)
        .withColumn("epoch", explode_outer(epochs))
        .withColumn("due", epoch * source_size + midpoint)
    )
    return _with_positions(samples, sources, num_knots).select(
        *("doc_id", "origin.source", "size", "source_size", "target"),
        *("copies", "epoch", "position", "text_hash"),
    )


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    word_count = regexp_count(text_or_empty(text_col), lit(WORD)).cast("bigint")
    return docs.select(
        *doc_key_columns(id_col, text_col),
        _source_join_key(source_col),
        word_count.alias("size"),
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return one row per use of a document, in training order, without shuffling any text.

    ``schedules`` has the columns ``source`` and ``schedule``. The mix contains ``share`` times the
    word count of ``docs``, with each source capped at ``max_epochs`` epochs. Documents are never
    split, so a source deviates from its target by at most half a document.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    the document's number of ``copies``, the zero-based ``epoch``, the ``position`` in words
    trained on, and ``text_hash``. An unsampled document has one row with null ``epoch`` and
    ``position``. Running totals use a range sort, so a large source is spread over many tasks.

    Null is treated as a regular source. Sources without a schedule and texts without words are not
    sampled. Every row counts as a document, even if its id is null or duplicated. The result
    depends on ``seed`` and on the rows, not on their order or partitioning.
    """
    samples = _sample_documents(
        _sizes(docs, id_col, text_col, source_col), schedules, share, max_epochs, seed
    )
    return samples.orderBy(*map(asc_nulls_last, _TRAINING_ORDER))


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the full rows, resampled and range-sorted according to :func:`plan_curriculum`."""
    doc_sizes = _sizes(docs, id_col, text_col, source_col)
    samples = materialize(
        _sample_documents(doc_sizes, schedules, share, max_epochs, seed).select(
            *_TRAINING_ORDER
        )
    )
    keep_flags = samples.filter("coalesce(epoch, 0) = 0").withColumn("kept", lit(True))
    positions = materialize_lookup(
        samples.dropna(subset="epoch").select("position", doc_join_key())
    )
    mixed_docs = join_skewed(
        select_kept_documents(docs, keep_flags, id_col, text_col), positions, ["key"]
    )
    return mixed_docs.orderBy("position", "key").select("row.*")
