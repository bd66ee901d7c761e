"""Tables derived from segments: observations, visits, event tables and timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstream.functions import hl7
from clinstream.operators.sequence import positions

VISIT_COLUMNS = ["source", "message_no", "seq", "message_id", "patient_name", "message_date",
                 "reason_for_visit"]


def filter_segments(segments: DataFrame, name: str = "OBX") -> DataFrame:
    """Keep one segment type (exact, case-sensitive).

    On a stored segment table partitioned by segment_id this prunes to one
    partition folder.
    """
    return segments.where(F.col("segment_id") == F.lit(name))


def dated_segments(segments: DataFrame) -> DataFrame:
    """Segments of messages that carry a valid message date."""
    return segments.where(F.col("message_date").isNotNull())


def observations(segments: DataFrame, position: int = 5) -> DataFrame:
    """Every OBX segment with its header columns, segment_value and OBX-``position``
    as ``observation_value`` (unchanged; NULL when the segment is too short)."""
    obx = filter_segments(segments, "OBX")
    return obx.select("source", "message_no", "seq", "message_id", "patient_name",
                      "message_date", "segment_value",
                      hl7.element(hl7.elements(F.col("segment_value")), position)
                      .alias("observation_value"))


def observation_values(segments: DataFrame, position: int = 5) -> DataFrame:
    """OBX-``position`` of every OBX segment, unchanged ('None' stays a string).

    NULL when the segment is too short, the empty string when the field is empty.
    """
    return observations(segments, position).drop("segment_value")


def normalize_notes(visits: DataFrame, column: str = "observation_value",
                    out: str = "reason_for_visit") -> DataFrame:
    """Underscores in a note read as spaces; nothing else changes."""
    return visits.withColumn(out, F.translate(F.col(column), "_", " "))


def visit_reasons(segments: DataFrame) -> DataFrame:
    """What each visit was for: OBX-5 with underscores read as spaces, one row per OBX."""
    return normalize_notes(observation_values(segments)).select(*VISIT_COLUMNS)


def visits_by_name(visits: DataFrame) -> DataFrame:
    """Visits in ascending patient-name order (nulls first, binary string order)."""
    return visits.orderBy(F.col("patient_name").asc_nulls_first())


def patient_timeline(segments: DataFrame) -> DataFrame:
    """Each patient's dated segments in time order with a running ``step``.

    A patient is a (patient_name, patient_address) pair, compared
    null-safely; unnamed rows are left out.  Steps are computed with
    :func:`clinstream.operators.sequence.positions`, so a patient with a
    very long history is spread over several tasks.
    """
    rows = (dated_segments(segments).where(F.col("patient_name").isNotNull())
            .select("patient_name", "patient_address", "source", "message_no", "seq",
                    "message_id", "message_date", "segment_id", "segment_value"))
    stepped = positions(rows, ["patient_name", "patient_address"],
                        ["message_date", "source", "message_no", "seq"], out="step")
    return stepped.select("patient_name", "patient_address", "step", "source", "message_no",
                          "seq", "message_id", "message_date", "segment_id", "segment_value")


def scrub_values(df: DataFrame, columns: tuple[str, ...] = ("message_id", "patient_name",
                                                            "patient_address")) -> DataFrame:
    """Delete apostrophes and backslashes from the given columns; other text is untouched."""
    return df.select(*[F.translate(F.col(c), "'\\", "").alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def project_patients(messages: DataFrame) -> DataFrame:
    """Contact details per message, duplicates kept."""
    return messages.select("message_id", "patient_name", "patient_address")


def distinct_patients(records: DataFrame) -> DataFrame:
    """Distinct (message_id, patient_name, patient_address), null-safe."""
    return records.select("message_id", "patient_name", "patient_address").distinct()


FIELD_EVENT_COLUMNS = ["message_id", "segment_id", "seq", "field_id", "message_date",
                       "segment_value", "field_value"]
FIELD_EVENT_KEY = FIELD_EVENT_COLUMNS[:5]


def distinct_field_events(segments: DataFrame) -> DataFrame:
    """Distinct seven-column field events of segments with their ``fields``, an array of (field_id, field_value).

    Equal events lie in equal segments, so these are brought together whole and give each of their
    fields once.  A task then never holds a copy of the segment's text for every field.
    """
    key = [c for c in FIELD_EVENT_COLUMNS if c not in ("field_id", "field_value")]
    lists = (segments.select(*key, "fields").repartition(*key).groupBy(*key)
             .agg(F.sort_array(F.flatten(F.collect_set("fields"))).alias("_all")))
    once = F.filter("_all", lambda f, i: (i == 0) | ~f.eqNullSafe(F.get(F.col("_all"), i - 1)))
    return lists.select(*key, F.inline(once)).select(*FIELD_EVENT_COLUMNS)


def segment_events(segments: DataFrame) -> DataFrame:
    """Distinct (message_id, segment_id, seq, segment_value, message_date) segment events."""
    return segments.select("message_id", "segment_id", "seq", "segment_value",
                           "message_date").distinct()


def condition_outcomes(segments: DataFrame) -> DataFrame:
    """Per (OBX-3 condition, OBX-5 value): messages reporting it and the date range.

    Segments without a non-empty OBX-3 are left out; a NULL value is its own
    group.  The distinct message count is a two-level aggregation, so a
    very common condition is pre-aggregated on every executor.
    """
    obs = filter_segments(segments, "OBX")
    parts = hl7.elements(F.col("segment_value"))
    rows = (obs
            .select("source", "message_no", "message_date",
                    hl7.element(parts, 3).alias("condition"),
                    hl7.element(parts, 5).alias("value"))
            .where(F.length("condition") > 0))
    per_message = (rows.groupBy("condition", "value", "source", "message_no")
                   .agg(F.min("message_date").alias("d")))
    return (per_message.groupBy("condition", "value")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.min("d").alias("first_date"), F.max("d").alias("last_date")))
