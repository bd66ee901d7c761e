"""Known phrases in notes: what a note documents, and which of it no diagnosis code covers.

A note is its list of terms.  Notes repeat a lot, so phrases are looked for in distinct notes, and
the visits join the result.  Every place of a note is joined by its first term with the lengths of
the phrases that start so, and the texts of these lengths with the phrases.  No note meets all phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinstream.functions import hl7
from clinstream.operators.text import note_terms, remove_stop_words

VISIT = ["source", "message_no", "seq"]


def joined_terms(text: Column) -> Column:
    """A text's terms joined by one space, as those of a note, whose underscores are spaces."""
    return F.array_join(note_terms(F.translate(text, "_", " ")), " ")


def synonym_phrases(dictionary: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """``phrase, code``: every synonym of the code dictionary with its codes, unless it has only stop words."""
    synonyms = dictionary.select(F.col("loinc_num").alias("code"), F.explode(F.split("relatednames2", ";", -1)).alias("synonym"))
    phrases = synonyms.select(joined_terms(F.col("synonym")).alias("phrase"), "code").where("phrase <> ''").distinct()
    telling = remove_stop_words(phrases.withColumn("telling", F.split("phrase", " ")), stop_terms, "telling")
    return telling.where(F.size("telling") > 0).select("phrase", "code")


def phrase_places(notes: DataFrame, phrases: DataFrame) -> DataFrame:
    """``note_key, position, n_terms, phrase``: every place, from 1, where a phrase stands in a note.

    ``notes`` has ``note``, joined terms; notes that repeat are searched once.  ``note_key`` is the
    note's SHA-256 digest.  ``phrases`` has ``phrase``, joined terms.
    """
    known = phrases.select("phrase").distinct().withColumn("terms", F.split("phrase", " "))
    lengths = known.select(F.get("terms", F.lit(0)).alias("first"), F.size("terms").alias("n_terms")).distinct()
    longest = lengths.agg(F.max("n_terms")).first()[0] or 1
    distinct = notes.select("note").where("note <> ''").distinct().select(F.sha2("note", 256).alias("note_key"), F.split("note", " ").alias("terms"))
    following = F.transform(F.sequence(F.lit(1), F.size("terms")), lambda at: F.slice("terms", at, F.lit(longest)))
    places = distinct.select("note_key", F.posexplode(following).alias("at", "following"))
    candidates = (places.join(lengths, F.get("following", F.lit(0)) == F.col("first")).where(F.size("following") >= F.col("n_terms"))
                  .select("note_key", (F.col("at") + 1).cast("int").alias("position"), "n_terms",
                          F.array_join(F.slice("following", F.lit(1), F.col("n_terms")), " ").alias("phrase")))
    return candidates.join(known.select("phrase"), "phrase", "left_semi").select("note_key", "position", "n_terms", "phrase")


def longest_mentions(places: DataFrame) -> DataFrame:
    """``note_key, position, phrase``: the phrases met when a note is read from left to right, the longest at each place.

    Reading goes on behind a mention, so mentions never overlap.  Places that overlap nothing before
    them start a new stretch, and only the places of one stretch are gathered.
    """
    reading = Window.partitionBy("note_key").orderBy("position")
    reached = F.max(F.col("position") + F.col("n_terms")).over(reading.rangeBetween(Window.unboundedPreceding, -1))
    longest_first = F.struct("position", (-F.col("n_terms")).alias("back"), "phrase")
    stretches = (places.withColumn("apart", F.coalesce(F.col("position") >= reached, F.lit(True)).cast("int"))
                 .withColumn("stretch", F.sum("apart").over(reading))
                 .groupBy("note_key", "stretch").agg(F.array_sort(F.collect_list(longest_first)).alias("places")))
    start = F.struct(F.lit(0).alias("next"), F.expr("cast(array() as array<struct<position: int, phrase: string>>)").alias("kept"))
    read = F.aggregate("places", start, lambda so_far, place: F.when(place["position"] < so_far["next"], so_far).otherwise(F.struct(
        (place["position"] - place["back"]).alias("next"),
        F.concat(so_far["kept"], F.array(F.struct(place["position"].alias("position"), place["phrase"].alias("phrase")))).alias("kept"))))
    return stretches.select("note_key", F.inline(read["kept"]))


def annotate_notes(notes: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every phrase that a visit's note mentions, with its place and its number of codes.

    ``notes`` are visits with ``note``, joined terms; they are read twice.  ``phrases`` has ``phrase, code``.
    Null codes do not count.
    """
    codes = phrases.groupBy("phrase").agg(F.count_distinct("code").alias("n_codes"))
    mentions = longest_mentions(phrase_places(notes, phrases)).join(codes, "phrase")
    return (notes.select(*VISIT, F.sha2("note", 256).alias("note_key")).join(mentions, "note_key")
            .select(*VISIT, "position", "phrase", "n_codes"))


def coded_conditions(diagnoses: DataFrame) -> DataFrame:
    """``mrn, phrase``: the conditions that each patient's diagnosis segments describe (second part of DG1-3)."""
    described = F.get(F.split(hl7.element(hl7.elements(F.col("segment_value")), 3), hl7.COMPONENT_SEP, -1), F.lit(1))
    return diagnoses.select("mrn", joined_terms(described).alias("phrase")).where("phrase <> ''").distinct()


def uncoded_diagnoses(observations: DataFrame, coded: DataFrame) -> DataFrame:
    """Per patient, the conditions that visit notes mention but none of the patient's diagnosis segments has.

    ``observations`` are OBX segments with ``mrn``; ``coded`` is the result of :func:`coded_conditions`, and
    a condition counts as known if any patient has it.  Notes without a record number are left out.
    """
    notes = observations.where("mrn is not null").select(
        "mrn", "source", "message_no", "message_date", joined_terms(hl7.element(hl7.elements(F.col("segment_value")), 5)).alias("note"))
    mentions = phrase_places(notes, coded).select("note_key", "phrase").distinct()
    per_message = (notes.withColumn("note_key", F.sha2("note", 256)).join(mentions, "note_key")
                   .groupBy("mrn", "phrase", "source", "message_no").agg(F.min("message_date").alias("first"), F.max("message_date").alias("last")))
    return (per_message.groupBy("mrn", "phrase")
            .agg(F.count("*").alias("n_messages"), F.min("first").alias("first_date"), F.max("last").alias("last_date"))
            .join(coded, ["mrn", "phrase"], "left_anti").withColumnRenamed("phrase", "condition"))
