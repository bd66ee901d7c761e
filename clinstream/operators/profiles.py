"""Data-quality and volume profiles over landed messages and their segments.

All profiles are group-bys with map-side partial aggregation; distinct
counts run as two-level aggregations, so a dominant key (a busy segment
type, a common code) is reduced on every executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstream.functions import hl7

# Optional sign, digits, optional decimal fraction; no exponent or separators.
NUMERIC_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def segment_completeness(segments: DataFrame) -> DataFrame:
    """Per segment type: occurrences, messages, mean fill ratio and most field slots."""
    fill = F.when(F.col("field_count") > 0, F.col("valued_count") / F.col("field_count"))
    return (segments.groupBy("segment_id")
            .agg(F.count(F.lit(1)).alias("n_segments"),
                 F.countDistinct("source", "message_no").alias("n_messages"),
                 F.avg(fill).alias("avg_fill"),
                 F.max("field_count").cast("int").alias("max_fields")))


def message_type_profile(texts: DataFrame) -> DataFrame:
    """Per message type (MSH-9): messages, mean segments, messages with PID and with OBX."""
    lines = hl7.segment_lines(F.col("message"))
    first = F.get(lines, F.lit(0))
    per_message = texts.select(
        hl7.msh_field(first, 9).alias("message_type"),
        F.size(lines).alias("n_segments"),
        hl7.has_segment(lines, "PID").cast("int").alias("has_pid"),
        hl7.has_segment(lines, "OBX").cast("int").alias("has_obx"))
    return (per_message.groupBy("message_type")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.avg("n_segments").alias("avg_segments"),
                 F.sum("has_pid").cast("long").alias("n_with_pid"),
                 F.sum("has_obx").cast("long").alias("n_with_obx")))


def _numeric_observations(observations: DataFrame) -> DataFrame:
    """NM-typed OBX rows with code (OBX-3 before '^') and an is-numeric flag."""
    parts = hl7.elements(F.col("segment_value"))
    code = F.nullif(F.substring_index(hl7.element(parts, 3), "^", 1), F.lit(""))
    trimmed = F.regexp_replace(F.col("observation_value"), r"^\s+|\s+$", "")
    return (observations
            .where(hl7.element(parts, 2) == F.lit("NM"))
            .select("source", "message_no", "seq", "message_id", code.alias("code"),
                    "observation_value",
                    F.coalesce(trimmed.rlike(NUMERIC_PATTERN), F.lit(False)).alias("numeric"),
                    trimmed.alias("_trimmed")))


def observation_value_stats(observations: DataFrame) -> DataFrame:
    """Per NM observation code: values, numeric values, and their min, max and mean."""
    rows = _numeric_observations(observations).where(F.col("code").isNotNull())
    num = F.when(F.col("numeric"), F.col("_trimmed").cast("double"))
    return (rows.groupBy("code")
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.count(num).alias("n_numeric"),
                 F.min(num).alias("min_value"), F.max(num).alias("max_value"),
                 F.avg(num).alias("mean_value")))


def invalid_numeric_observations(observations: DataFrame) -> DataFrame:
    """NM observations whose value is missing or not a number."""
    return (_numeric_observations(observations)
            .where(~F.col("numeric"))
            .select("source", "message_no", "seq", "message_id", "code", "observation_value"))


def unknown_observation_codes(observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Observation codes (OBX-3 before '^') that no dictionary row carries.

    The anti-join runs on the distinct codes of each side, which are far
    fewer than the observations.
    """
    parts = hl7.elements(F.col("segment_value"))
    code = F.nullif(F.substring_index(hl7.element(parts, 3), "^", 1), F.lit(""))
    obs = observations.select("source", "message_no", code.alias("code")).where(
        F.col("code").isNotNull())
    counted = (obs.groupBy("code")
               .agg(F.count(F.lit(1)).alias("n_segments"),
                    F.countDistinct("source", "message_no").alias("n_messages")))
    known = codes.select(F.col("loinc_num").alias("code")).distinct()
    return counted.join(known, "code", "left_anti")


def abnormal_flag_summary(observations: DataFrame) -> DataFrame:
    """Per observation code (OBX-3 before '^') and abnormal flag (OBX-8): results and messages.

    An empty or absent flag is NULL and forms its own group; observations
    without a code are left out.  The message count is a two-level
    aggregation, so a very common code is reduced on every executor first.
    """
    parts = hl7.elements(F.col("segment_value"))
    rows = (observations
            .select("source", "message_no",
                    F.nullif(F.substring_index(hl7.element(parts, 3), "^", 1), F.lit(""))
                    .alias("code"),
                    F.nullif(hl7.element(parts, 8), F.lit("")).alias("abnormal_flag"))
            .where(F.col("code").isNotNull()))
    return (rows.groupBy("code", "abnormal_flag")
            .agg(F.count(F.lit(1)).alias("n_results"),
                 F.countDistinct("source", "message_no").alias("n_messages")))


def duplicate_observations(observations: DataFrame) -> DataFrame:
    """Observations repeated within a message: same (OBX-3, OBX-5), two or more times."""
    parts = hl7.elements(F.col("segment_value"))
    rows = observations.select("source", "message_no", "message_id",
                               hl7.element(parts, 3).alias("condition"), "observation_value")
    return (rows.groupBy("source", "message_no", "condition", "observation_value")
            .agg(F.first("message_id").alias("message_id"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2)
            .select("source", "message_no", "message_id", "condition", "observation_value", "n"))


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose content repeats another file's, grouped by content.

    Grouping is on a SHA-256 of the content plus its length, so the shuffle
    moves digests rather than whole files.
    """
    keyed = files.select("source", F.sha2("content", 256).alias("digest"),
                         F.length(F.encode("content", "UTF-8")).cast("long").alias("size"))
    return (keyed.groupBy("digest", "size")
            .agg(F.array_sort(F.collect_list("source")).alias("sources"))
            .where(F.size("sources") >= 2)
            .select(F.col("sources")[0].alias("first_source"), "sources",
                    F.size("sources").cast("long").alias("n_files"),
                    F.col("size").alias("size_bytes")))
