"""Jobs over the landed message files (``hl7_files``).

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame; nothing is collected.  All of them start from
:func:`messages`, one row per HL7 message, and stay shuffle-free up to the
first aggregation.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from clinstream.operators import care, patients, phrases, profiles, sequences, structure, tables
from clinstream.plans.catalog import spread, table
from clinstream.session import new_run_dir
from clinstream.sources import segments as segment_store


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed-file table: one row per file with its whole text."""
    return table(spark, tables_dir, "hl7_files")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of every landed file: source, message_no, message."""
    return structure.split_messages(spread(landed_files(spark, tables_dir)))


def split_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every HL7 message of every landed file, numbered within its file."""
    return messages(spark, tables_dir)


def message_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's control ID (MSH-10) and calendar date (MSH-7)."""
    return structure.message_headers(messages(spark, tables_dir))


def patient_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's patient name from its first PID segment."""
    return structure.patient_names(messages(spark, tables_dir))


def patient_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's patient address (first four parts of PID-11)."""
    return structure.patient_addresses(messages(spark, tables_dir))


def message_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact details each message carries, duplicates and nulls kept."""
    return structure.message_patients(messages(spark, tables_dir))


def scrub_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact details with apostrophes and backslashes removed, as older exports did."""
    return tables.scrub_values(message_patients(spark, tables_dir))


def index_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every segment, numbered in its message and within its segment type."""
    return structure.index_segments(messages(spark, tables_dir))


def segment_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's completeness: field slots and filled fields."""
    return structure.segment_field_counts(index_segments(spark, tables_dir))


def index_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty field with its positional address such as PID_5."""
    return structure.index_fields(index_segments(spark, tables_dir))


def field_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-empty components of non-repeating fields, such as PID_5_2."""
    return structure.field_components(index_fields(spark, tables_dir))


def field_repetitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-empty repetitions of repeating fields with their number."""
    return structure.field_repetitions(index_fields(spark, tables_dir))


def repetition_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-empty components of every repetition."""
    return structure.repetition_components(field_repetitions(spark, tables_dir))


def flag_malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is wrong with each message whose header cannot be filled."""
    return structure.flag_malformed_messages(messages(spark, tables_dir))


def segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segment table computed from the landed files (not stored)."""
    return structure.segment_table(messages(spark, tables_dir))


def observation_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The OBX segments of all messages with their message header."""
    return structure.named_segments(messages(spark, tables_dir), ("OBX",))


def dated_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of messages that carry a valid date."""
    return tables.dated_segments(segments(spark, tables_dir))


def observation_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OBX-5 of every observation segment, unchanged."""
    return tables.observation_values(observation_segments(spark, tables_dir))


def visit_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: what each visit was for, one row per OBX segment."""
    return tables.visit_reasons(observation_segments(spark, tables_dir))


def visits_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits ordered by patient name for review."""
    return tables.visits_by_name(visit_reasons(spark, tables_dir))


def patient_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's dated segments in time order with a step number."""
    return tables.patient_timeline(segments(spark, tables_dir))


def condition_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation code and value: messages reporting it and when."""
    return tables.condition_outcomes(observation_segments(spark, tables_dir))


def message_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON message document per message (not written)."""
    return structure.message_documents(messages(spark, tables_dir))


def convert_message_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Write one JSON document per message (one per line) to a folder; returns the documents.

    A rerun into the same folder replaces its earlier output.  The messages are converted once, into a
    table with their keys; the folder and the result are read from it.
    """
    docs, keyed_dir = message_documents(spark, tables_dir), new_run_dir(spark, "keyed-documents")
    docs.write.parquet(keyed_dir)
    docs = spark.read.schema(docs.schema).parquet(keyed_dir)
    segment_store.write_documents(docs, out_dir or new_run_dir(spark, "documents"))
    return docs


def build_segment_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Parse every landed file into the stored segment table and read it back."""
    out_dir = out_dir or new_run_dir(spark, "segments")
    segment_store.write_segments(segments(spark, tables_dir), out_dir)
    return segment_store.read_segments(spark, out_dir)


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------

def segment_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment type: occurrences, messages and how full its fields are."""
    return profiles.segment_completeness(segments(spark, tables_dir))


def message_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message type: volume, size and patient and observation presence."""
    return profiles.message_type_profile(messages(spark, tables_dir))


def observation_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric observation code: counts, range and mean of numbers."""
    return profiles.observation_value_stats(tables.observations(observation_segments(spark, tables_dir)))


def invalid_numeric_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric-typed observations whose value is missing or not a number."""
    return profiles.invalid_numeric_observations(
        tables.observations(observation_segments(spark, tables_dir)))


def unknown_observation_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation codes that the code dictionary does not contain."""
    return profiles.unknown_observation_codes(tables.observations(observation_segments(spark, tables_dir)),
                                              table(spark, tables_dir, "code_dictionary"))


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations repeated within one message."""
    return profiles.duplicate_observations(tables.observations(observation_segments(spark, tables_dir)))


def abnormal_flag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation code and abnormal flag: results and messages."""
    return profiles.abnormal_flag_summary(tables.observations(observation_segments(spark, tables_dir)))


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose content repeats another file."""
    return profiles.duplicate_files(landed_files(spark, tables_dir))


# --------------------------------------------------------------------------
# Patients by record number
# --------------------------------------------------------------------------

def patient_message_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record number's messages, control IDs, files and date range."""
    return patients.patient_message_history(messages(spark, tables_dir))


def latest_patient_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record number's name and address from its latest message."""
    return patients.latest_patient_contact(messages(spark, tables_dir))


def address_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record number's address history as dated runs."""
    return patients.address_change_history(messages(spark, tables_dir))


def link_patient_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MR and SS identifiers seen together, grouped into patient identities."""
    members = patients.pid_identifiers(index_segments(spark, tables_dir))
    return patients.link_identifiers(members)


def observation_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's numeric results per code in time order, with the change between results."""
    texts = messages(spark, tables_dir)
    mrns = patients.messages_with_mrn(texts).select("source", "message_no", "mrn")
    return patients.observation_trends(tables.observations(structure.named_segments(texts, ("OBX",))), mrns)


# --------------------------------------------------------------------------
# Care and research
# --------------------------------------------------------------------------

def patient_problem_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's diagnoses and allergies and when they were reported."""
    return care.patient_problem_list(structure.named_segments(messages(spark, tables_dir), ("DG1", "AL1")))


def hospital_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions paired with their discharges, for planning of beds and staff."""
    return care.hospital_stays(messages(spark, tables_dir))


def uncoded_diagnoses(spark: SparkSession, tables_dir: str, conditions_dir: str | None = None) -> DataFrame:
    """Conditions that a patient's notes mention but no diagnosis codes, so that they get documented and billed.

    The coded conditions of all patients are stored first, because three steps need them.
    """
    conditions_dir = conditions_dir or new_run_dir(spark, "coded-conditions")
    coded = phrases.coded_conditions(structure.named_segments(messages(spark, tables_dir), ("DG1",)))
    coded.write.mode("overwrite").parquet(conditions_dir)
    return phrases.uncoded_diagnoses(observation_segments(spark, tables_dir), spark.read.schema(coded.schema).parquet(conditions_dir))


def outcomes_by_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per diagnosed disease: lab results before and after its onset, and the hospital stays that followed."""
    return care.outcomes_by_disease(patient_problem_list(spark, tables_dir), observation_segments(spark, tables_dir),
                                    hospital_stays(spark, tables_dir))


def common_care_sequences(spark: SparkSession, tables_dir: str, share: float = 0.1) -> DataFrame:
    """Courses of care, as message types on successive dates, that at least ``share`` of the patients have."""
    return sequences.common_sequences(sequences.care_events(messages(spark, tables_dir)), share)


def build_lab_results_table(spark: SparkSession, tables_dir: str, segments_dir: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Store structured lab results made from the stored segment table, and read them back.

    Without ``segments_dir`` the segment table is built first.  A rerun into the same
    ``out_dir`` replaces the earlier results as a whole.
    """
    if segments_dir is None:
        segments_dir = new_run_dir(spark, "segments")
        build_segment_table(spark, tables_dir, segments_dir)
    out_dir = out_dir or new_run_dir(spark, "lab-results")
    obx, pid = (segment_store.read_segments(spark, segments_dir, name) for name in ("OBX", "PID"))
    results = care.lab_results(obx, pid, table(spark, tables_dir, "code_dictionary"))
    results.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(results.schema).parquet(out_dir)


def pseudonymize_segment_table(spark: SparkSession, tables_dir: str, secret: str | None = None,
                               names: tuple[str, ...] = care.SHARED_SEGMENTS, out_dir: str | None = None) -> DataFrame:
    """Store a copy of the segments for analysts, with a patient key in place of identifying fields.

    Without ``secret`` a random one is used and forgotten, so the keys of two runs do not match.
    """
    key = secret.encode() if secret else secrets.token_bytes(32)
    out_dir = out_dir or new_run_dir(spark, "shared-segments")
    copy = care.pseudonymized_segments(structure.named_segments(messages(spark, tables_dir), names), key)
    copy.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(copy.schema).parquet(out_dir)
