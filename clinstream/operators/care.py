"""Tables for care teams and analysts: problem lists, hospital stays, lab results and
segments without identifying fields."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstream.functions import hl7
from clinstream.functions.time import utc_date
from clinstream.operators.profiles import NUMERIC_PATTERN
from clinstream.operators.sequence import positions

#: Segments that analysts may see; relatives, guarantors and insurance are not among them.
SHARED_SEGMENTS = ("MSH", "EVN", "PID", "PV1", "OBR", "OBX", "NTE", "AL1", "DG1")
#: Elements of PID that identify nobody: segment name, set number and sex.
SHARED_PID_ELEMENTS = (0, 1, 8)


def _filled(parts: Column, n: int) -> Column:
    return F.nullif(hl7.element(parts, n), F.lit(""))


def patient_problem_list(segments: DataFrame) -> DataFrame:
    """Per record number, each diagnosis (DG1-3) and allergy (AL1-3) with its messages and dates.

    ``segments`` are DG1 and AL1 segments with ``mrn``; those without a record number or a
    problem are left out.  A problem repeated within one message counts once.
    """
    rows = segments.select(
        "mrn", F.when(F.col("segment_id") == "DG1", "diagnosis").otherwise("allergy").alias("kind"),
        _filled(hl7.elements(F.col("segment_value")), 3).alias("problem"),
        "source", "message_no", "message_date").where("mrn is not null and problem is not null")
    per_message = rows.groupBy("mrn", "kind", "problem", "source", "message_no").agg(F.min("message_date").alias("day"))
    return (per_message.groupBy("mrn", "kind", "problem")
            .agg(F.count("*").alias("n_messages"), F.min("day").alias("first_date"), F.max("day").alias("last_date")))


def _utc_minute(text: Column) -> Column:
    """The first 12 characters read as yyyyMMddHHmm in UTC; NULL if not a real time."""
    head = F.substring(text, 1, 12)
    hour, minute = (F.substring(head, at, 2).try_cast("int") for at in (9, 11))
    real = head.rlike("^[0-9]{12}$") & (hour < 24) & (minute < 60)
    return F.when(real, F.timestamp_seconds(F.unix_date(hl7.yyyymmdd_date(head)).cast("long") * 86400 + hour * 3600 + minute * 60))


#: An admission or a discharge; equal ones count once.
STAY_EVENT = {"mrn": "string", "facility": "string", "at": "timestamp", "admission": "boolean"}


def stay_events(messages: DataFrame, header: Column, patient: Column, event: Column) -> DataFrame:
    """The admissions (ADT^A01) and discharges (ADT^A03) among messages, from their MSH, PID and EVN lines.

    Messages without a record number or a real event time are left out.
    """
    parts = hl7.elements(header)
    kind = F.split(hl7.element(parts, 8), hl7.COMPONENT_SEP, -1)
    return (messages.select(hl7.pid_mrn(patient).alias("mrn"), _filled(parts, 3).alias("facility"),
                            F.when(F.get(kind, F.lit(0)) == "ADT", F.get(kind, F.lit(1))).alias("event"),
                            _utc_minute(hl7.element(hl7.elements(event), 2)).alias("at"))
            .where("mrn is not null and at is not null and event in ('A01', 'A03')")
            .select("mrn", "facility", "at", (F.col("event") == "A01").alias("admission")).distinct())


def hospital_stays(texts: DataFrame) -> DataFrame:
    """Every admission of the messages with the discharge that ends it, if any."""
    lines = hl7.segment_lines(F.col("message"))
    return stays(stay_events(texts.where(F.col("message").startswith("MSH")), F.get(lines, F.lit(0)),
                             hl7.first_segment(lines, "PID"), hl7.first_segment(lines, "EVN")))


def stays(events: DataFrame) -> DataFrame:
    """Every admission with the discharge that ends it, if any.

    Events are in time order per record number and facility, a discharge before an admission
    of the same minute.  A stay then ends exactly when the next event is a discharge.  The next event is
    found by a join on positions, so a patient with very many events is spread over several tasks.
    """
    ordered = positions(events, ["mrn", "facility"], ["at", "admission"], out="step")
    admitted = ordered.where("admission").select("mrn", "facility", F.col("at").alias("admitted_at"), "step")
    ends = ordered.where("not admission").select(F.col("mrn").alias("end_mrn"), F.col("facility").alias("end_facility"),
                                                 F.col("at").alias("discharged_at"), (F.col("step") - 1).alias("end_step"))
    same = (F.col("mrn") == F.col("end_mrn")) & F.col("facility").eqNullSafe(F.col("end_facility")) & (F.col("step") == F.col("end_step"))
    minutes = (F.unix_seconds("discharged_at") - F.unix_seconds("admitted_at")) / 60
    return admitted.join(ends, same, "left").select("mrn", "facility", "admitted_at", "discharged_at", minutes.cast("long").alias("stay_minutes"))


def outcomes_by_disease(problems: DataFrame, observations: DataFrame, hospital_stays: DataFrame) -> DataFrame:
    """Per diagnosed disease: its patients' lab results before and from its onset, and the stays that followed.

    A disease is a diagnosis up to its first ``.`` or ``^``; a patient has it from the first dated diagnosis.
    A result is abnormal if its flag (OBX-8) is filled and not ``N``.  Results and stays are summed by patient
    and day before they meet the diseases, so a patient with very many of them adds few rows.
    """
    onsets = (problems.where("kind = 'diagnosis' and first_date is not null")
              .select("mrn", F.regexp_extract("problem", "^[^.^]*", 0).alias("disease"), "first_date")
              .where("disease <> ''").groupBy("mrn", "disease").agg(F.min("first_date").alias("onset")))
    abnormal = F.coalesce(_filled(hl7.elements(F.col("segment_value")), 8) != "N", F.lit(False)).cast("long")
    none = F.lit(0).cast("long")
    results = observations.where("message_date is not null").select(
        "mrn", F.col("message_date").alias("day"), F.lit(1).alias("results"), abnormal.alias("abnormal"), none.alias("stays"), none.alias("ended"), none.alias("minutes"))
    followed = hospital_stays.select("mrn", utc_date(F.col("admitted_at")), none, none, F.lit(1), F.col("stay_minutes").isNotNull().cast("long"), F.coalesce("stay_minutes", none))
    counts = ["results", "abnormal", "stays", "ended", "minutes"]
    days = results.union(followed).where("mrn is not null").groupBy("mrn", "day").agg(*[F.sum(c).alias(c) for c in counts])
    later = F.col("day") >= F.col("onset")
    total = lambda column, when: F.coalesce(F.sum(F.when(when, F.col(column))), none)
    patients = onsets.groupBy("disease").agg(F.count("*").alias("n_patients"))
    sums = onsets.join(days, "mrn").groupBy("disease").agg(
        total("results", ~later).alias("results_before"), total("abnormal", ~later).alias("abnormal_before"),
        total("results", later).alias("results_after"), total("abnormal", later).alias("abnormal_after"),
        total("stays", later).alias("n_stays"), F.try_divide(total("minutes", later), total("ended", later)).alias("mean_stay_minutes"))
    return patients.join(sums, "disease", "left").na.fill(0, [c for c in sums.columns if c not in ("disease", "mean_stay_minutes")])


def lab_results(observations: DataFrame, patient_segments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One structured row per OBX segment, with its patient and what the dictionary says is measured.

    ``observations`` and ``patient_segments`` are the OBX and PID rows of the segment table.
    Absent and empty elements are NULL; ``components`` is empty for an unknown code.
    """
    parts = hl7.elements(F.col("segment_value"))
    mrns = (patient_segments.groupBy("source", "message_no").agg(F.min_by("segment_value", "seq").alias("pid"))
            .select("source", "message_no", hl7.pid_mrn(F.col("pid")).alias("mrn")))
    components = (dictionary.groupBy(F.col("loinc_num").alias("code"))
                  .agg(F.array_sort(F.collect_set("component")).alias("components")))
    trimmed = F.regexp_replace("value", r"^\s+|\s+$", "")
    numeric = (F.col("value_type") == "NM") & trimmed.rlike(NUMERIC_PATTERN)
    rows = observations.select(
        "source", "message_no", "seq", "message_id", "message_date",
        F.nullif(F.substring_index(hl7.element(parts, 3), "^", 1), F.lit("")).alias("code"),
        *[_filled(parts, n).alias(name) for n, name in ((2, "value_type"), (5, "value"), (6, "units"), (7, "reference_range"), (8, "abnormal_flag"))])
    return (rows.join(mrns, ["source", "message_no"], "left").join(components, "code", "left")
            .select("source", "message_no", "seq", "message_id", "message_date", "mrn", "code",
                    F.coalesce("components", F.array().cast("array<string>")).alias("components"), "value_type", "value",
                    F.when(numeric, trimmed.cast("double")).alias("numeric_value"), "units", "reference_range", "abnormal_flag"))


def with_keyed_digest(rows: DataFrame, column: str, secret: bytes, name: str) -> DataFrame:
    """Add ``name``, the HMAC-SHA256 of a string column in hexadecimal; NULL stays NULL.

    The secret comes in as a table of one row.  As a literal it would stand in the query plan, which
    Spark writes to its event log.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    pads = rows.sparkSession.createDataFrame([tuple(bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))], "_inner binary, _outer binary")
    digest = F.sha2(F.concat("_outer", F.unhex(F.sha2(F.concat("_inner", F.col(column).cast("binary")), 256))), 256)
    return rows.join(F.broadcast(pads)).withColumn(name, digest).drop("_inner", "_outer")


def pseudonymized_segments(segments: DataFrame, secret: bytes) -> DataFrame:
    """Segments with ``patient_key`` in place of the patient's identifying fields.

    The key is a keyed digest of the record number: equal for equal patients and secrets,
    and impossible to compute without the secret.  Free text in notes is not searched.
    """
    kept = F.transform(hl7.elements(F.col("segment_value")), lambda part, n: F.when(n.isin(*SHARED_PID_ELEMENTS), part).otherwise(""))
    value = F.when(F.col("segment_id") == "PID", F.array_join(kept, "|")).otherwise(F.col("segment_value"))
    return (with_keyed_digest(segments, "mrn", secret, "patient_key")
            .select("source", "message_no", "seq", "message_id", "message_date", "patient_key", "segment_id", value.alias("segment_value")))
