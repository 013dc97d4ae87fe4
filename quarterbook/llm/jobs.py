"""Jobs that run each corpus operator on its full input table with production settings.

The data directory holds ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as ``<name>.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    greatest,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
)

from quarterbook import storage
from quarterbook.llm import warc
from quarterbook.llm.bpe import resolve_tokenizer_path
from quarterbook.llm.curriculum import assign_schedules_round_robin, plan_curriculum
from quarterbook.llm.documents import row_order
from quarterbook.llm.exact_dedup import find_exact_duplicates
from quarterbook.llm.licenses import scan_licenses
from quarterbook.llm.neighbours import find_nearest_neighbours
from quarterbook.llm.packing import pack_in_order, pack_chunks, tokenize_and_chunk
from quarterbook.llm.simhash import find_near_duplicates
from quarterbook.llm.token_counts import count_tokens
from quarterbook.llm.toxicity import ToxicityModel, score_toxicity
from quarterbook.llm.toxicity_training import train_toxicity
from quarterbook.llm.url_filter import classify_urls, extract_path
from quarterbook.operators.joins import join_skewed
from quarterbook.scratch import resolve_output_dir
from quarterbook.sources.tables import table_path, ensure_min_parallelism

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

TOXICITY_THRESHOLD = 0.3

# Training starts with a uniform mix and shifts linearly, giving mean weights of 5, 2 and 1.
SOURCE_SCHEDULES = ((1, 9), (1, 3), (1, 1))
MAX_EPOCHS = 3

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

NUM_NEIGHBOURS = 10
QUERY_SAMPLE_INTERVAL = 100


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, including any extra columns."""
    path = table_path(data_dir, name)
    storage.require_path(spark, path)
    return spark.read.parquet(path)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence texts and notices in each document."""
    return scan_licenses(_read_texts(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select(
        "doc_id", hex_fingerprint, "component_id", "group_size", "kept"
    )


def _tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None, turn: Column | None = None
) -> DataFrame:
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, turn=turn
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        *chunks.drop("doc_tokens", "ids").columns, checksum, "doc_tokens"
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed sequences, with a checksum of its token ids."""
    return pack_chunks(_tokenize_with_checksums(docs, tokenizer_dir), SEQUENCE_TOKENS)


def build_ordered_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Like :func:`build_packing_layout`, but preserve the stored row order of ``docs``."""
    chunks = _tokenize_with_checksums(docs, tokenizer_dir, row_order(docs))
    return pack_in_order(chunks, ["turn", "start"], SEQUENCE_TOKENS).drop("turn")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences."""
    return build_packing_layout(_read_texts(spark, data_dir), tokenizer_dir)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files under ``warc``, read them back and return record metadata."""
    warc_dir = f"{resolve_output_dir(spark, output_dir)}/warc"
    pages = read_corpus_table(spark, data_dir, "pages")
    index = warc.write_archives(pages, warc_dir, datetime.now(UTC))
    payload_stats = {
        "size": octet_length("payload").cast("bigint"),
        "digest": sha2("payload", 256),
    }
    records = (
        warc.read_records(index, warc_dir)
        .withColumns(payload_stats)
        .drop("payload", "url")
    )
    return warc.resolve_revisits(records, list(payload_stats)).selectExpr(
        "page_id",
        "size AS payload_bytes",
        "digest AS payload_digest",
        "record_type",
        "refers_to",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed ``TOKEN_LIMIT``."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(_read_texts(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def _is_holdout() -> Column:
    """Flag the 25% of ids whose labels are held out for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on the ``docs`` that have a label in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~_is_holdout()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate the toxic passages."""
    model = build_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(_read_texts(spark, data_dir), model)
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted, "passages"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples per document, ordered by first use."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_curriculum(
        docs,
        assign_schedules_round_robin(docs, SOURCE_SCHEDULES),
        max_epochs=MAX_EPOCHS,
    )
    return plan.filter("coalesce(epoch, 0) = 0").selectExpr(
        *("doc_id", "size", "source_size", "target", "size * copies AS taken"),
        *("source", "position AS first_position"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id to keep."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    hex_digest = lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", hex_digest)


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join pages to labels on the URL path's trailing id; ``bad`` means toxic or low quality."""
    doc_id = regexp_extract(extract_path("url"), r"/(\d+)(/|\.html)?\z", 1).try_cast(
        "bigint"
    )
    is_bad = greatest(col("toxic") == 1, col("quality") == 0)
    doc_labels = labels.groupBy("doc_id").agg(F.max(is_bad).alias("bad"))
    return join_skewed(
        pages.select("url", doc_id.alias("doc_id")), doc_labels, ["doc_id"]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    return classify_urls(pages, label_pages(pages, labels), URL_RULES)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every hundredth embedding id, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(queries, vectors, NUM_NEIGHBOURS).withColumnRenamed(
        "distance", "score"
    )


JOBS = (
    document_licenses,
    toxicity_scores,
    url_verdicts,
    exact_duplicate_groups,
    near_duplicate_groups,
    embedding_neighbours,
    document_token_counts,
    source_mix,
    packed_pieces,
    archived_pages,
)
