"""Build packed training sequences from raw documents in five stages that each write a table."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.llm import jobs
from quarterbook.llm.curriculum import assign_schedules_round_robin, mix_documents
from quarterbook.llm.exact_dedup import drop_exact_duplicates
from quarterbook.llm.simhash import drop_near_duplicates
from quarterbook.llm.toxicity import drop_toxic
from quarterbook.scratch import resolve_output_dir
from quarterbook.session import limit_arrow_batch_size
from quarterbook.sources.tables import table_path, ensure_min_parallelism


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and filter out toxic documents."""
    limit_arrow_batch_size(spark)
    return drop_toxic(
        ensure_min_parallelism(docs),
        jobs.build_toxicity_model(docs, sf_dir),
        jobs.TOXICITY_THRESHOLD,
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, in training order."""
    schedules = assign_schedules_round_robin(docs, jobs.SOURCE_SCHEDULES)
    return mix_documents(docs, schedules, max_epochs=jobs.MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document occurrence into sequences, preserving the training order."""
    limit_arrow_batch_size(spark)
    return jobs.build_ordered_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final table.

    Each stage reads the previous stage's output from ``output_dir``, which must not already contain
    these tables. It defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = table_path(base_dir, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
