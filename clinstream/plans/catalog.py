"""Named input tables in a tables folder: ``{tables_dir}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinstream.sources.feed import FEED_SCHEMA
from clinstream.sources.files import LANDED_FILE_SCHEMA

CODE_DICTIONARY_SCHEMA = T.StructType([
    T.StructField(name, T.StringType()) for name in
    ["loinc_num", "component", "property", "time_aspct", "system", "scale_typ", "method_typ",
     "class", "status", "relatednames2", "long_common_name"]])

PATIENT_CONTACTS_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("patient_name", T.StringType()),
    T.StructField("patient_address", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

STOP_TERMS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

SCHEMAS = {
    "hl7_feed": FEED_SCHEMA,
    "hl7_files": LANDED_FILE_SCHEMA,
    "code_dictionary": CODE_DICTIONARY_SCHEMA,
    "patient_contacts": PATIENT_CONTACTS_SCHEMA,
    "stop_terms": STOP_TERMS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema (no inference pass)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer splits than cores.

    A small landing often arrives as one Parquet file with one row group,
    which Spark reads in a single task; the per-row parsing that follows
    would then run on one core.  Large inputs have many splits already and
    are returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
