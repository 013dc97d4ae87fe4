"""Small test corpora covering common edge cases."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterbook.plain_sql import load_plain_sql

# Column names that the operators use internally.
CLASHING_NAMES = """
    key row kept n fingerprint digest text_hash group_size score found position size lot origin
    epoch matches host path payload vector id length toxic fold
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiouä"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "ÄÖ \x00 a\x0bb\x0cc\xa0d\u2003e 😀 言葉 İstanbul ΟΔΟΣ e\u0301",
    "it's  <|endoftext|> I'LL\n\n  <|startoftext|>x.,. 1234",
    generate_text(0, 70_000),
    "z" * 30_000,
]
# All edge case texts, plus a duplicate row, a duplicate ID with different text, and two null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, generate_text(1, 9)),
    (None, "one"),
    (None, generate_text(2, 9)),
]


def make_documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to expose column name collisions."""
    df = spark.createDataFrame(list(rows), schema)
    extra_columns = {
        name: lit("extra") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(extra_columns)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Pass rows through, but fail the first task attempt for partition 1 after its last batch."""

    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0 and task.partitionId() == 1:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows) -> list[tuple]:
    """The order in which ``tests.helpers.tuples`` gives rows."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def sql_result(data_dir: str, query_name: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.register(
                table, pq.read_table(Path(data_dir) / f"{table}.parquet")
            )
        return pa.table(connection.sql(load_plain_sql(query_name))).to_pylist()
