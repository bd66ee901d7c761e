"""Message structuring: landed files to messages, segments, fields and documents.

Every job here is a narrow projection over message rows: higher-order
functions split and number the text inside each row, and ``inline`` /
``explode`` emit child rows.  Nothing shuffles, so the jobs pipeline with
the file scan and scale with the number of input partitions.

Tables
------
texts     source, message_no, message
segments  header, segment_id, seq, occurrence, segment_value, field_count, valued_count
fields    source, message_no, seq, field_id, field_value

where header is source, message_no, message_id, message_date, patient_name,
patient_address.  (source, message_no) is the unique message key, because
control IDs collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstream.functions import hl7

# Characters treated as white space when padding is stripped from a line:
# the ASCII spaces and controls \t \n \v \f \r, the separators \x1c-\x1f,
# NEL, no-break space and the Unicode space characters.
WHITESPACE_CLASS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0e), *range(0x1c, 0x21), 0x85, 0xa0, 0x1680, *range(0x2000, 0x200b),
                               0x2028, 0x2029, 0x202f, 0x205f, 0x3000]))

HEADER_COLUMNS = ["message_id", "message_date", "patient_name", "patient_address"]
SEGMENT_TABLE_COLUMNS = ["source", "message_no", "message_id", "message_date", "patient_name",
                         "patient_address", "segment_id", "seq", "occurrence", "segment_value",
                         "field_count", "valued_count"]


#: Shorter chunks of a file are no messages.
LEAST_MESSAGE_LENGTH = 4


def strip_padding(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))


def message_chunks(content: Column) -> Column:
    """The HL7 messages of one file's text, as an array of CR-joined chunks.

    Line ends are normalised to CR, every line is stripped of padding and
    blank lines are dropped.  A chunk starts at the first line and at every
    line beginning with ``MSH``; chunks under 4 characters are dropped.
    """
    lines = F.split(hl7.normalize_line_ends(content), hl7.SEGMENT_SEP, -1)
    kept = F.filter(F.transform(lines, strip_padding), lambda l: F.length(l) > 0)
    chunks = F.split(F.array_join(kept, hl7.SEGMENT_SEP), r"\r(?=MSH)", -1)
    return F.filter(chunks, lambda c: F.length(c) >= LEAST_MESSAGE_LENGTH)


def split_messages(files: DataFrame, source: str = "source", content: str = "content") -> DataFrame:
    """One row per message of every landed file: source, message_no, message.

    ``message_no`` is the 1-based position among the file's kept chunks.
    Chunks that do not start with MSH are kept (and flagged by
    :func:`flag_malformed_messages`).  Files with the same content under
    different paths keep their own rows.
    """
    return (files
            .select(F.col(source).alias("source"),
                    F.posexplode(message_chunks(F.col(content))).alias("pos", "message"))
            .select("source", (F.col("pos") + 1).cast("int").alias("message_no"), "message"))


def _with_lines(texts: DataFrame) -> DataFrame:
    return texts.withColumn("_lines", hl7.segment_lines(F.col("message")))


def message_header(texts: DataFrame) -> DataFrame:
    """Header of every message: source, message_no, message_id, message_date,
    patient_name, patient_address.

    message_id is MSH-10, message_date the calendar day of MSH-7, both NULL
    when the message does not start with MSH.  Name and address come from
    the first PID segment (see :mod:`clinstream.functions.hl7`).
    """
    return (_with_lines(texts)
            .select("source", "message_no", hl7.header_struct(F.col("_lines")).alias("h"))
            .select("source", "message_no", *[F.col("h")[c].alias(c) for c in HEADER_COLUMNS]))


def message_headers(texts: DataFrame) -> DataFrame:
    """source, message_no, message_id, message_date."""
    first = F.get(hl7.segment_lines(F.col("message")), F.lit(0))
    return texts.select("source", "message_no",
                        hl7.msh_field(first, 10).alias("message_id"),
                        hl7.message_date(first).alias("message_date"))


def patient_names(texts: DataFrame) -> DataFrame:
    """source, message_no, patient_name from the first PID (``^`` as space, untrimmed)."""
    pid = hl7.first_segment(hl7.segment_lines(F.col("message")), "PID")
    return texts.select("source", "message_no", hl7.pid_name(pid).alias("patient_name"))


def patient_addresses(texts: DataFrame) -> DataFrame:
    """source, message_no, patient_address: first four parts of PID-11 of the first PID."""
    pid = hl7.first_segment(hl7.segment_lines(F.col("message")), "PID")
    return texts.select("source", "message_no", hl7.pid_address(pid).alias("patient_address"))


def message_patients(texts: DataFrame) -> DataFrame:
    """Contact details carried by every message, duplicates and nulls kept."""
    return message_header(texts).select("source", "message_no", "message_id",
                                         "patient_name", "patient_address")


def _with_segment_names(texts: DataFrame) -> DataFrame:
    """Messages with their lines (``_lines``) and segment names (``_ids``) as columns.

    Computing both in their own projection means the per-segment lambdas
    below read plain columns; an array referenced inside a lambda is
    otherwise re-evaluated for every element.
    """
    staged = texts.withColumn("_lines", hl7.segment_lines(F.col("message")))
    return staged.withColumn("_ids", F.transform("_lines", hl7.segment_name))


def _segment_structs(lines: Column, ids: Column) -> Column:
    """Numbered segments of a message as array<struct>.

    ``occurrence`` counts same-named segments at or before the position by
    scanning the names before it: quadratic in the segments of one message,
    which hold tens of segments, and free of any shuffle.
    """
    def one(line: Column, i: Column) -> Column:
        seg_id = F.get(ids, i)
        earlier = F.slice(ids, 1, i + 1)
        return F.struct(
            (i + 1).cast("int").alias("seq"),
            seg_id.alias("segment_id"),
            (F.size(earlier) - F.size(F.array_remove(earlier, seg_id))).cast("int").alias("occurrence"),
            line.alias("segment_value"))

    return F.transform(lines, one)


def index_segments(texts: DataFrame) -> DataFrame:
    """One row per segment: source, message_no, seq, segment_id, occurrence, segment_value."""
    return (_with_segment_names(texts)
            .select("source", "message_no",
                    F.inline(_segment_structs(F.col("_lines"), F.col("_ids"))))
            .select("source", "message_no", "seq", "segment_id", "occurrence", "segment_value"))


def segment_field_counts(segments: DataFrame) -> DataFrame:
    """Completeness of every segment: field slots and non-empty fields."""
    parts = hl7.elements(F.col("segment_value"))
    return segments.select("source", "message_no", "seq",
                           hl7.field_count(parts, F.col("segment_id")).alias("field_count"),
                           hl7.valued_count(parts, F.col("segment_id")).alias("valued_count"))


def segment_table(texts: DataFrame) -> DataFrame:
    """The stored segment table: one row per segment with its message header.

    The header gets a projection of its own: beside ``inline`` it would be computed
    for every segment instead of once per message.  Fields are counted on the emitted rows.
    """
    lines, ids = F.col("_lines"), F.col("_ids")
    parts = hl7.elements(F.col("segment_value"))
    # The generator takes the array expression itself: exploding a column
    # would make Spark infer a size filter and evaluate the array twice.
    return (_with_segment_names(texts).withColumn("h", hl7.header_struct(lines))
            .select("source", "message_no", "h", F.inline(_segment_structs(lines, ids)))
            .select("source", "message_no", "h.*", "seq", "segment_id", "occurrence", "segment_value",
                    hl7.field_count(parts, F.col("segment_id")).alias("field_count"),
                    hl7.valued_count(parts, F.col("segment_id")).alias("valued_count"))
            .select(*SEGMENT_TABLE_COLUMNS))


def named_segments(texts: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The segments with one of these exact names, with their message header and ``mrn``.

    Lines are picked by name before anything else is computed for them, so this is
    much cheaper than the full segment table.
    """
    lines = F.col("_lines")
    numbered = F.transform(lines, lambda line, i: F.struct(
        (i + 1).cast("int").alias("seq"), hl7.segment_name(line).alias("segment_id"), line.alias("segment_value")))
    return (_with_lines(texts)
            .withColumns({"h": hl7.header_struct(lines), "mrn": hl7.pid_mrn(hl7.first_segment(lines, "PID"))})
            .select("source", "message_no", "h", "mrn",
                    F.inline(F.filter(numbered, lambda s: s["segment_id"].isin(*names))))
            .select("source", "message_no", "h.*", "mrn", "seq", "segment_id", "segment_value"))


def build_segment_table(files: DataFrame) -> DataFrame:
    """Landed files straight to the segment table."""
    return segment_table(split_messages(files))


# --------------------------------------------------------------------------
# Fields
# --------------------------------------------------------------------------

def index_fields(segments: DataFrame) -> DataFrame:
    """Every non-empty field: source, message_no, seq, field_id (e.g. PID_5), field_value."""
    entries = hl7.field_entries(hl7.elements(F.col("segment_value")), F.col("segment_id"))
    return (segments
            .select("source", "message_no", "seq", F.inline(entries))
            .select("source", "message_no", "seq", "field_id", "field_value"))


def field_components(fields: DataFrame) -> DataFrame:
    """Non-empty components of non-repeating fields, addressed like PID_5_2."""
    fid, val = F.col("field_id"), F.col("field_value")
    return (fields
            .where(hl7.has_components(fid, val))
            .select("source", "message_no", "seq", F.inline(hl7.components(fid, val)))
            .select("source", "message_no", "seq", "field_id", "field_value"))


def field_repetitions(fields: DataFrame) -> DataFrame:
    """Non-empty repetitions of repeating fields (MSH_2 excepted) with their number."""
    fid, val = F.col("field_id"), F.col("field_value")
    return (fields
            .where(hl7.is_repeating(fid, val))
            .select("source", "message_no", "seq", F.inline(hl7.repetitions(fid, val)))
            .select("source", "message_no", "seq", "field_id",
                    F.col("pos").alias("rep"), "field_value"))


def repetition_components(repetitions: DataFrame) -> DataFrame:
    """Non-empty components of every repetition that holds a ``^``."""
    fid, val = F.col("field_id"), F.col("field_value")
    return (repetitions
            .where(val.contains("^"))
            .select("source", "message_no", "seq", "rep", F.inline(hl7.components(fid, val)))
            .select("source", "message_no", "seq", "field_id", "rep", "field_value"))


# --------------------------------------------------------------------------
# Nested message documents
# --------------------------------------------------------------------------

_ENTRIES_TYPE = "array<struct<field_id:string,field_value:string,pos:int>>"
REPETITIONS_TYPE = "array<struct<_id:string,Val:string,Rep:int>>"


def _no_entries() -> Column:
    return F.array().cast(_ENTRIES_TYPE)


def _repetition_entries(field_id: Column, value: Column) -> Column:
    """Repetitions array of a repeating field: each repetition, then its components."""
    def one(r: Column) -> Column:
        comps = F.when(r["field_value"].contains("^"),
                       hl7.components(r["field_id"], r["field_value"])).otherwise(_no_entries())
        head = F.array(F.struct(r["field_id"].alias("_id"), r["field_value"].alias("Val"),
                                r["pos"].alias("Rep")))
        return F.concat(head, F.transform(
            comps, lambda c: F.struct(c["field_id"].alias("_id"), c["field_value"].alias("Val"),
                                      r["pos"].alias("Rep"))))
    return F.flatten(F.transform(hl7.repetitions(field_id, value), one))


def _field_document_entries(parts: Column, seg_id: Column) -> Column:
    """Fields array of one segment: every non-empty field followed by its components."""
    def one(f: Column) -> Column:
        fid, val = f["field_id"], f["field_value"]
        reps = F.when(hl7.is_repeating(fid, val), _repetition_entries(fid, val))
        head = F.array(F.struct(fid.alias("_id"), val.alias("Val"), reps.alias("Repetitions")))
        return F.when(hl7.has_components(fid, val), F.concat(head, F.transform(
            hl7.components(fid, val),
            lambda c: F.struct(c["field_id"].alias("_id"), c["field_value"].alias("Val"),
                               F.lit(None).cast(REPETITIONS_TYPE).alias("Repetitions"))))).otherwise(head)
    return F.flatten(F.transform(hl7.field_entries(parts, seg_id), one))


def structure_messages(texts: DataFrame) -> DataFrame:
    """Nested message table: source, message_no, header columns and ``segments``.

    ``segments`` is array<struct<_id, Rep, Seq, Val, FC, VF, Fields>> in the
    layout of the JSON message document, built in one projection.
    """
    lines, ids = F.col("_lines"), F.col("_ids")

    def seg_doc(s: Column) -> Column:
        return hl7.bound(hl7.elements(s["segment_value"]), lambda parts: F.struct(
            s["segment_id"].alias("_id"), s["occurrence"].alias("Rep"), s["seq"].alias("Seq"),
            s["segment_value"].alias("Val"), hl7.field_count(parts, s["segment_id"]).alias("FC"),
            hl7.valued_count(parts, s["segment_id"]).alias("VF"),
            _field_document_entries(parts, s["segment_id"]).alias("Fields")))

    return (_with_segment_names(texts)
            .select("source", "message_no",
                    hl7.header_struct(lines).alias("h"),
                    F.transform(_segment_structs(lines, ids), seg_doc).alias("segments"))
            .select("source", "message_no", "h.*", "segments"))


def document_json(messages: DataFrame) -> Column:
    """The JSON message document of a structured message row.

    Keys: id, date ('YYYY-MM-DD 00:00:00'), name, address and segments.
    Missing header values are JSON null; ``Repetitions`` appears only on
    repeating fields.
    """
    header = F.to_json(
        F.struct(F.col("message_id").alias("id"),
                 F.date_format("message_date", "yyyy-MM-dd 00:00:00").alias("date"),
                 F.col("patient_name").alias("name"),
                 F.col("patient_address").alias("address")),
        {"ignoreNullFields": "false"})
    # Header keys keep JSON nulls; inside segments, null Repetitions are omitted.
    body = F.to_json(F.col("segments"))
    return F.concat(F.regexp_replace(header, r"\}$", ""),
                    F.lit(',"segments":'), F.coalesce(body, F.lit("[]")), F.lit("}"))


def message_documents(texts: DataFrame) -> DataFrame:
    """source, message_no, message_id, document (one JSON document per message)."""
    structured = structure_messages(texts)
    return structured.select("source", "message_no", "message_id",
                             document_json(structured).alias("document"))


# --------------------------------------------------------------------------
# Malformed messages
# --------------------------------------------------------------------------

def flag_malformed_messages(texts: DataFrame) -> DataFrame:
    """One row per message and problem; clean messages give no rows.

    Problems: ``no_msh`` (first line is not MSH), else ``no_control_id`` and
    ``no_date``; independently ``no_pid`` (no PID segment), else ``no_name``
    and ``no_address``.  Header values are carried as they are.
    """
    lines = hl7.segment_lines(F.col("message"))
    first = F.get(lines, F.lit(0))
    with_header = texts.select(
        "source", "message_no",
        hl7.header_struct(lines).alias("h"),
        hl7.starts_with_msh(first).alias("msh"),
        hl7.has_segment(lines, "PID").alias("pid"))
    h = F.col("h")
    problems = F.filter(F.array(
        F.when(~F.col("msh"), F.lit("no_msh")),
        F.when(F.col("msh") & h["message_id"].isNull(), F.lit("no_control_id")),
        F.when(F.col("msh") & h["message_date"].isNull(), F.lit("no_date")),
        F.when(~F.col("pid"), F.lit("no_pid")),
        F.when(F.col("pid") & h["patient_name"].isNull(), F.lit("no_name")),
        F.when(F.col("pid") & h["patient_address"].isNull(), F.lit("no_address")),
    ), lambda p: p.isNotNull())
    return (with_header
            .select("source", "message_no", F.explode(problems).alias("problem"), "h.*")
            .select("source", "message_no", "problem", *HEADER_COLUMNS))
