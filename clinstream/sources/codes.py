"""The laboratory code dictionary as a CSV file with a header row.

Values may hold quotes (doubled inside quoted values), commas and line
breaks, so the reader runs in multi-line mode with ``"`` as both quote and
escape character.  Every column is read as a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Keep padding, and tell a missing value from an empty one.
EXACT_VALUES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "nullValue": "\\N", "emptyValue": ""}
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
               "mode": "PERMISSIVE", "encoding": "UTF-8", **EXACT_VALUES}


def read_code_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read the dictionary CSV; header names are lower-cased, values stay strings."""
    df = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    renamed = df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])
    return renamed.select(*columns) if columns else renamed


def write_code_csv(codes: DataFrame, path: str) -> None:
    """Write a dictionary as CSV with a header, quoting values that need it."""
    (codes.write.mode("overwrite")
     .options(header="true", quote='"', escape='"', quoteAll="true", **EXACT_VALUES)
     .csv(path))


def write_prepared_codes(prepared: DataFrame, path: str) -> None:
    """Store the prepared code table (Parquet)."""
    prepared.write.mode("overwrite").parquet(path)
