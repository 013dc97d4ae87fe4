"""Text exports for downstream systems: ``;``-delimited CSV stages and JSON documents."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarterbook import storage
from quarterbook.errors import MissingInputError

# Multiline CSV files cannot be split across tasks, so keep them small.
ROWS_PER_FILE = 1_000_000

# Preserve text exactly. The defaults trim whitespace, escape with a backslash, drop NUL before
# a quote and normalize line endings inside values.
_CSV_DIALECT = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with UTF-8 CSV. Nulls become empty fields and empty strings ``""``."""
    writer = df.write.options(**_CSV_DIALECT, **storage.SUCCESS_MARKER_OPTIONS)
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(folder, mode="overwrite")


def read_stage(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a stage written by :func:`export_csv`, raising if it is missing or incomplete."""
    if not storage.is_write_complete(spark, folder):
        raise MissingInputError(f"There is no finished stage in {folder}")
    # Use a nullValue that never matches, so only unquoted empty fields are null and "" is preserved.
    reader = spark.read.options(**_CSV_DIALECT, nullValue=uuid.uuid4().hex)
    return reader.csv(
        folder, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def export_json(documents: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``documents`` in JSON Lines format, then read them back."""
    writer = documents.write.options(**storage.SUCCESS_MARKER_OPTIONS)
    writer.json(folder, mode="overwrite", encoding="UTF-8", ignoreNullFields=False)
    return documents.sparkSession.read.json(folder, documents.schema, mode="FAILFAST")
