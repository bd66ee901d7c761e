"""Patient-level views keyed by medical record number, and identifier linking.

The patient table of the bus is keyed by message control ID, which is not a
patient key.  These jobs key on the record number in PID-3 instead.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstream.functions import hl7
from clinstream.operators.profiles import NUMERIC_PATTERN
from clinstream.operators.sequence import positions, running_total
from clinstream.session import shared_dir


def messages_with_mrn(texts: DataFrame) -> DataFrame:
    """Messages with header columns and ``mrn`` (PID-3 of the first PID, first repetition,
    first component; NULL when empty or absent)."""
    lines = hl7.segment_lines(F.col("message"))
    pid = hl7.first_segment(lines, "PID")
    return texts.select("source", "message_no", hl7.header_struct(lines).alias("h"),
                        hl7.pid_mrn(pid).alias("mrn")).select(
        "source", "message_no", "mrn", "h.*")


def patient_message_history(texts: DataFrame) -> DataFrame:
    """Per record number: messages, distinct control IDs, files and the date range."""
    rows = messages_with_mrn(texts).where(F.col("mrn").isNotNull())
    return (rows.groupBy("mrn")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.countDistinct("message_id").alias("n_control_ids"),
                 F.countDistinct("source").alias("n_files"),
                 F.min("message_date").alias("first_date"),
                 F.max("message_date").alias("last_date")))


def latest_patient_contact(texts: DataFrame) -> DataFrame:
    """Per record number: name, address, control ID and date of the latest message.

    Latest is the greatest (message_date, source, message_no), with a NULL
    date below every date.  A max over a struct keeps this a partially
    aggregated group-by, so a very common record number is reduced on
    every executor before the shuffle.
    """
    rows = messages_with_mrn(texts).where(F.col("mrn").isNotNull())
    ranked = F.struct(F.col("message_date").isNotNull().alias("has_date"), "message_date",
                      "source", "message_no", "patient_name", "patient_address", "message_id")
    return (rows.groupBy("mrn")
            .agg(F.max(ranked).alias("m"), F.count(F.lit(1)).alias("n_messages"))
            .select("mrn", "m.patient_name", "m.patient_address", "m.message_id",
                    "m.message_date", "n_messages"))


def address_change_history(texts: DataFrame) -> DataFrame:
    """Per record number, runs of consecutive messages at one address, with validity dates.

    Messages are numbered per record number in (date, source, message_no)
    order; each message is paired with its predecessor by an equi-join on
    (mrn, position), a change of address (null-safe) opens a run, and a
    running total of the changes numbers the runs.  Positions and running
    totals come from :mod:`clinstream.operators.sequence`, and neighbours
    are found by joins on unique keys, so no single task has to hold a
    record number with a very long history.
    """
    rows = (messages_with_mrn(texts)
            .where(F.col("mrn").isNotNull() & F.col("message_date").isNotNull())
            .select("mrn", "message_date", "source", "message_no", "patient_address"))
    order = ["message_date", "source", "message_no"]
    numbered = positions(rows, ["mrn"], order, out="pos")
    prev = numbered.select(F.col("mrn").alias("_p_mrn"), (F.col("pos") + 1).alias("_p_pos"),
                           F.col("patient_address").alias("_p_address"),
                           F.lit(True).alias("_p_exists"))
    paired = numbered.join(prev, (numbered["mrn"] == prev["_p_mrn"])
                           & (numbered["pos"] == prev["_p_pos"]), "left")
    opens = F.when(F.col("_p_exists").isNull(), F.lit(1)).when(
        ~F.col("_p_address").eqNullSafe(F.col("patient_address")), F.lit(1)).otherwise(F.lit(0))
    marked = paired.select("mrn", "pos", "message_date", "patient_address",
                           opens.cast("long").alias("_open"))
    runs_numbered = running_total(marked, ["mrn"], ["pos"], F.col("_open"), "run_no")
    runs = (runs_numbered.groupBy("mrn", "run_no")
            .agg(F.min(F.struct("pos", "patient_address")).alias("_first"),
                 F.min("message_date").alias("valid_from"),
                 F.count(F.lit(1)).alias("n_messages"))
            .select("mrn", F.col("run_no").cast("int").alias("run_no"),
                    F.col("_first.patient_address").alias("patient_address"),
                    "valid_from", "n_messages"))
    following = runs.select(F.col("mrn").alias("_n_mrn"), (F.col("run_no") - 1).alias("_n_run"),
                            F.col("valid_from").alias("valid_to"))
    linked = runs.join(following, (runs["mrn"] == following["_n_mrn"])
                       & (runs["run_no"] == following["_n_run"]), "left")
    return linked.select("mrn", "run_no", "patient_address", "valid_from", "valid_to",
                         "n_messages")


def observation_trends(observations: DataFrame, mrns: DataFrame) -> DataFrame:
    """Each patient's numeric results per observation code, in time order, with the change
    from the previous result.

    ``observations`` are OBX rows with ``segment_value`` and
    ``observation_value``; ``mrns`` maps (source, message_no) to the record
    number.  Only NM results whose value is a number, with a date, a record
    number and a code, are kept.  Steps come from the skew-safe positions of
    :mod:`clinstream.operators.sequence`, and the previous result is found by
    an equi-join on (mrn, code, step - 1), so a long history is spread over
    several tasks.
    """
    parts = hl7.elements(F.col("segment_value"))
    trimmed = F.regexp_replace(F.col("observation_value"), r"^\s+|\s+$", "")
    rows = (observations
            .where((hl7.element(parts, 2) == F.lit("NM")) & F.col("message_date").isNotNull()
                   & trimmed.rlike(NUMERIC_PATTERN))
            .select("source", "message_no", "seq", "message_date",
                    F.nullif(F.substring_index(hl7.element(parts, 3), "^", 1), F.lit(""))
                    .alias("code"),
                    trimmed.cast("double").alias("value"))
            .where(F.col("code").isNotNull())
            .join(mrns.where(F.col("mrn").isNotNull()), ["source", "message_no"]))
    stepped = positions(rows, ["mrn", "code"], ["message_date", "source", "message_no", "seq"],
                        out="step")
    prev = stepped.select(F.col("mrn").alias("_mrn"), F.col("code").alias("_code"),
                          (F.col("step") + 1).alias("_next"),
                          F.col("value").alias("previous_value"))
    joined = stepped.join(prev, (stepped["mrn"] == prev["_mrn"]) & (stepped["code"] == prev["_code"])
                          & (stepped["step"] == prev["_next"]), "left")
    return joined.select("mrn", "code", "step", "message_date", "source", "message_no", "seq",
                         "value", "previous_value",
                         (F.col("value") - F.col("previous_value")).alias("change"))


# --------------------------------------------------------------------------
# Identifier linking
# --------------------------------------------------------------------------

def pid_identifiers(segments: DataFrame) -> DataFrame:
    """group (one per PID segment) and identifier ('MR:...' or 'SS:...') rows."""
    pid = segments.where(F.col("segment_id") == F.lit("PID"))
    pid3 = hl7.element(hl7.elements(F.col("segment_value")), 3)

    def ident(rep):
        comps = F.split(rep, hl7.COMPONENT_SEP, -1)
        kind, value = F.get(comps, F.lit(4)), F.get(comps, F.lit(0))
        return F.when(kind.isin("MR", "SS") & (F.length(value) > 0),
                      F.concat(kind, F.lit(":"), value))

    ids = F.filter(F.transform(F.split(pid3, hl7.REPETITION_SEP, -1), ident),
                   lambda x: x.isNotNull())
    return (pid.select(F.struct("source", "message_no", "seq").alias("group"),
                       F.explode(F.array_distinct(ids)).alias("identifier"))
            .distinct())


def link_identifiers(membership: DataFrame, checkpoint_every: int = 2) -> DataFrame:
    """Connected components of identifiers linked by shared groups.

    Min-label propagation: every identifier starts with the least identifier
    of its groups, then repeatedly takes the least label found in any of
    its groups, and then that label's own label, until no label changes.  The
    number of rounds grows with the logarithm of the longest chain, and rounds
    go on until all labels are final.  Each round is two partially
    aggregated group-bys and two joins; lineage is cut with a reliable
    checkpoint in the shared folder every ``checkpoint_every`` rounds.
    Returns identifier, component_id, component_size.
    """
    spark = membership.sparkSession
    shared_dir(spark)
    members = membership.select("group", "identifier").persist()
    group_min = members.groupBy("group").agg(F.min("identifier").alias("g_label"))
    labels = (members.join(group_min, "group")
              .groupBy("identifier").agg(F.min("g_label").alias("label")))
    labels = labels.checkpoint()
    for i in count():
        group_label = (members.join(labels, "identifier")
                       .groupBy("group").agg(F.min("label").alias("g_label")))
        new_labels = (members.join(group_label, "group")
                      .groupBy("identifier").agg(F.min("g_label").alias("label")))
        onward = new_labels.select(F.col("identifier").alias("label"), F.col("label").alias("next"))
        new_labels = new_labels.join(onward, "label").select("identifier", F.col("next").alias("label"))
        if (i + 1) % checkpoint_every == 0:
            new_labels = new_labels.checkpoint()
        else:
            new_labels = new_labels.persist()
        changed = (new_labels.join(labels.withColumnRenamed("label", "old"), "identifier")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels.unpersist()
        labels = new_labels
        if not changed:
            break
    members.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select("identifier", F.col("label").alias("component_id"), "component_size"))
