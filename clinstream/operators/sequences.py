"""Courses of care that many patients share, mined from their dated messages."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstream.functions import hl7

#: A sequence that fewer patients have says little, whatever their share.
LEAST_PATIENTS = 5


def care_events(texts: DataFrame) -> DataFrame:
    """``mrn, day, type`` of every message that has all three; the type is such as ``ADT^A01``."""
    lines = hl7.segment_lines(F.col("message"))
    kind = F.substring_index(hl7.element(hl7.elements(F.get(lines, F.lit(0))), 8), "^", 2)
    return (texts.select(hl7.pid_mrn(hl7.first_segment(lines, "PID")).alias("mrn"),
                         hl7.header_struct(lines)["message_date"].alias("day"), kind.alias("type"))
            .where("mrn is not null and day is not null and type <> ''"))


def common_sequences(events: DataFrame, share: float) -> DataFrame:
    """``sequence, length, n_patients, share`` of all lists of two or more types that enough patients have.

    A patient has a sequence if its types occur in order, each on a later day than the one before; other events may
    lie between.  Enough are ``share`` of all patients and at least five.
    """
    days = events.groupBy("mrn", "day").agg(F.array_sort(F.collect_set("type")).alias("types"))
    courses = days.groupBy("mrn").agg(F.array_sort(F.collect_list(F.struct("day", "types")))["types"].alias("sequence")).select("sequence").persist()
    try:
        n = courses.count()
        # slightly less than asked for, since rounding could lose a sequence; the exact share is tested below
        least = max(share, LEAST_PATIENTS / max(n, 1)) * (1 - 1e-9)
        found = PrefixSpan(minSupport=min(least, 1.0), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(courses)
    finally:
        courses.unpersist()
    # types of one day are no sequence
    single = F.forall("sequence", lambda types: F.size(types) == 1) & (F.size("sequence") > 1)
    return (found.where(single & (F.col("freq") >= LEAST_PATIENTS) & (F.col("freq") / F.lit(float(max(n, 1))) >= share))
            .select(F.array_join(F.flatten("sequence"), " > ").alias("sequence"), F.size("sequence").alias("length"),
                    F.col("freq").alias("n_patients"), (F.col("freq") / F.lit(float(max(n, 1)))).alias("share")))
