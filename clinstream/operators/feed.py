"""Decoding the message bus: JSON documents to message, segment and field rows.

A record is accepted when its value is UTF-8 JSON text holding one object
whose ``segments`` is a non-empty array of objects.  Everything else is a
reject with a reason:

* ``empty``        value is null or zero bytes
* ``unparseable``  not UTF-8, not JSON, not an object, or ``segments`` is
                   present but not an array of objects
* ``no_segments``  ``segments`` missing, null or an empty array

Each record is parsed twice: once into header strings plus the raw
``segments`` text (with a corrupt-record column), once from that raw text
into the declared segment schema.  A wrong-typed value inside a segment
becomes NULL without losing the rest of the document; for string fields,
which the JSON reader would fill with a number's text, the few documents
whose raw text shows such a value are re-read as VARIANT to null it.

Redelivered records share (partition, offset).  Jobs that count records
drop those copies on a narrow projection; jobs that keep the latest row per
key need no de-duplication, because copies are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPETITION = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("Val", T.StringType()),
    T.StructField("Rep", T.IntegerType()),
])
FIELD = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("Val", T.StringType()),
    T.StructField("Repetitions", T.ArrayType(REPETITION)),
])
SEGMENT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("Rep", T.IntegerType()),
    T.StructField("Seq", T.IntegerType()),
    T.StructField("Val", T.StringType()),
    T.StructField("FC", T.IntegerType()),
    T.StructField("VF", T.IntegerType()),
    T.StructField("Fields", T.ArrayType(FIELD)),
])
SEGMENTS = T.ArrayType(SEGMENT)

# Outer document: header keys as strings and the segments array kept as raw text.
DOCUMENT_ENVELOPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("segments", T.StringType()),
])

HEADER = ["message_id", "message_date", "patient_name", "patient_address"]


def _header_value(c: Column) -> Column:
    """The string 'None' stands for a missing header value."""
    return F.when(c != F.lit("None"), c)


def document_date(c: Column) -> Column:
    """First 10 characters of the document date read as yyyy-MM-dd; NULL if not a real date."""
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Segments given as a string that holds an array are not an array; nested objects may have such a key too.
_SEGMENTS_IN_STRING = r'"segments"\s*:\s*"'
# A header value given as a number.  In quotes its text is kept as it is, such as 12.50.
_NUMBER_IN_HEADER = r'("(?:id|name|address)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?)(?=\s*[,}])'

# A segment or field key ``_id``/``Val`` followed by something other than a string.
_NON_STRING_TEXT = r'"(_id|Val)"\s*:\s*[^"\s]'


def _is_string(value: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.coalesce(kind == F.lit("STRING"), F.lit(False))


def strict_strings(typed: Column, raw: Column) -> Column:
    """Typed segments with non-string ``_id``/``Val`` values (segments and fields) set to NULL.

    Spark's JSON reader turns a number or object in a string field into its
    text; the raw segments are re-read as VARIANT to see each value's type.
    """
    elems = F.try_variant_get(F.try_parse_json(raw), "$", "array<variant>")
    no_fields = F.array().cast("array<variant>")
    kinds = F.transform(elems, lambda e: F.struct(
        _is_string(e, "$._id").alias("id"), _is_string(e, "$.Val").alias("val"),
        F.transform(F.coalesce(F.try_variant_get(e, "$.Fields", "array<variant>"), no_fields),
                    lambda f: F.struct(_is_string(f, "$._id").alias("id"),
                                       _is_string(f, "$.Val").alias("val"))).alias("fields")))

    def fix(s: Column, k: Column) -> Column:
        fields = F.zip_with(s["Fields"], k["fields"], lambda f, fk: F.struct(
            F.when(fk["id"], f["_id"]).alias("_id"), F.when(fk["val"], f["Val"]).alias("Val"),
            f["Repetitions"].alias("Repetitions")))
        return F.struct(F.when(k["id"], s["_id"]).alias("_id"), s["Rep"].alias("Rep"),
                        s["Seq"].alias("Seq"), F.when(k["val"], s["Val"]).alias("Val"),
                        s["FC"].alias("FC"), s["VF"].alias("VF"),
                        F.when(s["Fields"].isNotNull(), fields).alias("Fields"))

    return F.zip_with(typed, kinds, fix)


def classify_records(feed: DataFrame) -> DataFrame:
    """Every bus record with its decode outcome.

    Columns: partition, offset, arrival, value, reason (NULL when accepted),
    message_id, message_date, patient_name, patient_address, segments
    (typed array) and segment_count.  No de-duplication.
    """
    text = F.expr("try_validate_utf8(cast(value as string))")
    # In brackets, text after the document or a second one shows: the array then has not one element.
    exact = F.when(F.col("_text").rlike(_NUMBER_IN_HEADER), F.regexp_replace("_text", _NUMBER_IN_HEADER, '$1"$2"')).otherwise(F.col("_text"))
    documents = F.from_json(F.concat(F.lit("["), exact, F.lit("]")), T.ArrayType(DOCUMENT_ENVELOPE), STRICT_JSON)
    staged = feed.select(
        "partition", "offset", F.col("timestamp").alias("arrival"), "value",
        text.alias("_text")).withColumn("_documents", documents).withColumn("_env", F.get("_documents", F.lit(0)))
    raw_segments = F.col("_env.segments")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("_text"), "$.segments", "variant"))
    is_array = F.ltrim(raw_segments).startswith("[") & F.when(
        F.col("_text").rlike(_SEGMENTS_IN_STRING), F.coalesce(kind.startswith("ARRAY"), F.lit(False))).otherwise(True)
    staged = staged.withColumn("_typed", F.when(is_array, F.from_json(raw_segments, SEGMENTS, STRICT_JSON)))
    # Only documents whose raw text shows a non-string _id/Val take the
    # slower VARIANT pass that nulls those values.
    staged = staged.withColumn(
        "_segs", F.when(F.coalesce(raw_segments.rlike(_NON_STRING_TEXT), F.lit(False)),
                        F.coalesce(strict_strings(F.col("_typed"), raw_segments), F.col("_typed")))
        .otherwise(F.col("_typed")))
    is_object = F.coalesce(F.ltrim(F.col("_text")).startswith("{"), F.lit(False))
    reason = (F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty"))
              .when(F.col("_text").isNull(), F.lit("unparseable"))
              .when(~is_object | F.col("_env").isNull() | (F.size("_documents") != 1), F.lit("unparseable"))
              .when(raw_segments.isNull(), F.lit("no_segments"))
              .when(F.col("_segs").isNull(), F.lit("unparseable"))
              .when(F.exists("_segs", lambda s: s.isNull()), F.lit("unparseable"))
              .when(F.size("_segs") == 0, F.lit("no_segments")))
    return staged.select(
        "partition", "offset", "arrival", "value",
        reason.alias("reason"),
        _header_value(F.col("_env.id")).alias("message_id"),
        document_date(_header_value(F.col("_env.date"))).alias("message_date"),
        _header_value(F.col("_env.name")).alias("patient_name"),
        _header_value(F.col("_env.address")).alias("patient_address"),
        F.col("_segs").alias("segments"),
        F.size("_segs").cast("int").alias("segment_count"))


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated on the computed columns.

    A plain ``where`` on a decoded column is pushed below the projection
    that parses the JSON, and the parse is then repeated inside the filter
    once per reference.  Emitting kept rows through a generator leaves the
    parse in one place: each record is parsed once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def accepted(classified: DataFrame) -> DataFrame:
    """Accepted records of :func:`classify_records`."""
    return keep_where(classified, F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected records of :func:`classify_records`."""
    return keep_where(classified, F.col("reason").isNotNull())


def unique_records(feed: DataFrame) -> DataFrame:
    """One row per (partition, offset): redelivered copies are identical, so any one is kept."""
    return feed.dropDuplicates(["partition", "offset"])


def accepted_records(feed: DataFrame, *columns: str, distinct: bool = True) -> DataFrame:
    """Accepted records with the chosen columns (partition and offset always included).

    With ``distinct`` redelivered copies of a (partition, offset) are
    dropped: after the projection when only header columns are asked for
    (so few bytes shuffle), before decoding when the segments are (the raw
    JSON is more compact than the decoded arrays, and each record is then
    decoded once).
    """
    cols = ["partition", "offset"] + [c for c in columns if c not in ("partition", "offset")]
    if distinct and "segments" in cols:
        return accepted(classify_records(unique_records(feed))).select(*cols)
    out = accepted(classify_records(feed)).select(*cols)
    return out.dropDuplicates(["partition", "offset"]) if distinct else out


def decode_feed_documents(feed: DataFrame) -> DataFrame:
    """One row per accepted record: partition, offset, arrival, header and segment_count."""
    return accepted_records(feed, "arrival", *HEADER, "segment_count")


def rejected_records(feed: DataFrame) -> DataFrame:
    """One row per rejected record: partition, offset, arrival, reason, value (bytes unchanged)."""
    return (rejected(classify_records(feed))
            .select("partition", "offset", "arrival", "reason", "value")
            .dropDuplicates(["partition", "offset"]))


def feed_segments(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per element of each accepted document's segments array."""
    docs = accepted_records(feed, *HEADER, "segments", distinct=distinct)
    return (docs
            .select("partition", "offset", *HEADER,
                    F.posexplode("segments").alias("pos", "s"))
            .select("partition", "offset", (F.col("pos") + 1).cast("int").alias("position"),
                    *HEADER,
                    F.col("s._id").alias("segment_id"), F.col("s.Seq").alias("seq"),
                    F.col("s.Rep").alias("occurrence"), F.col("s.Val").alias("segment_value"),
                    F.col("s.FC").alias("field_count"), F.col("s.VF").alias("valued_count")))


def _segment_rows_with_fields(feed: DataFrame, distinct: bool, extra: tuple[str, ...] = ()
                              ) -> DataFrame:
    docs = accepted_records(feed, *extra, *HEADER, "segments", distinct=distinct)
    return docs.select("partition", "offset", *extra, *HEADER,
                       F.posexplode("segments").alias("pos", "s"))


def feed_field_lists(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per segment with its ``fields``, the (field_id, field_value) of each element of its Fields array."""
    return _segment_rows_with_fields(feed, distinct).select(
        *HEADER, F.col("s._id").alias("segment_id"), F.col("s.Seq").alias("seq"), F.col("s.Val").alias("segment_value"),
        F.transform("s.Fields", lambda f: F.struct(f["_id"].alias("field_id"), f["Val"].alias("field_value"))).alias("fields"))


def feed_fields(feed: DataFrame, distinct: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each segment's Fields array; Repetitions are dropped."""
    segs = _segment_rows_with_fields(feed, distinct, extra)
    return (segs
            .select("partition", "offset", *extra,
                    (F.col("pos") + 1).cast("int").alias("position"),
                    *HEADER,
                    F.col("s._id").alias("segment_id"), F.col("s.Seq").alias("seq"),
                    F.col("s.Val").alias("segment_value"),
                    F.posexplode("s.Fields").alias("fpos", "f"))
            .select("partition", "offset", *extra, "position",
                    (F.col("fpos") + 1).cast("int").alias("field_position"),
                    "message_id", "message_date", "patient_name", "patient_address",
                    "segment_id", "seq", "segment_value",
                    F.col("f._id").alias("field_id"), F.col("f.Val").alias("field_value")))
