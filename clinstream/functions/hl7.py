"""Column expressions that read HL7 v2 text.

All functions take and return :class:`pyspark.sql.Column` objects, so they
work on table columns and inside higher-order-function lambdas alike
(``F.transform``, ``F.filter``).  Nothing here leaves the JVM.

Numbering follows HL7: after splitting a segment on ``|``, 0-based element
*n* is field *n*, except in MSH, where field 1 is the separator itself and
element *n* is field *n + 1*.  "Empty" always means zero length; a single
space is a value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard HL7 v2 delimiters, as regular expressions for ``split``.
FIELD_SEP = r"\|"
COMPONENT_SEP = r"\^"
REPETITION_SEP = "~"
SEGMENT_SEP = "\r"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it.

    Inside a lambda, an expression is otherwise computed anew at each of its uses.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def normalize_line_ends(text: Column) -> Column:
    """CRLF and lone LF become CR."""
    return F.regexp_replace(text, r"\r\n|\n", "\r")


def segment_lines(message: Column) -> Column:
    """The CR-separated lines of a message, one per segment."""
    return F.split(message, SEGMENT_SEP, -1)


def segment_name(line: Column) -> Column:
    """Text before the first ``|``, or the whole line when it has none."""
    return F.substring_index(line, "|", 1)


def elements(line: Column) -> Column:
    """A segment split on ``|``, trailing empty elements kept."""
    return F.split(line, FIELD_SEP, -1)


def element(parts: Column, n: int) -> Column:
    """0-based element *n* of a split array, NULL when absent."""
    return F.get(parts, F.lit(n))


def first_segment(lines: Column, name: str) -> Column:
    """The first line whose segment name is exactly ``name``, or NULL."""
    return F.get(F.filter(lines, lambda l: segment_name(l) == F.lit(name)), F.lit(0))


def has_segment(lines: Column, name: str) -> Column:
    return F.exists(lines, lambda l: segment_name(l) == F.lit(name))


# --------------------------------------------------------------------------
# Message header (MSH, first PID)
# --------------------------------------------------------------------------

def starts_with_msh(first_line: Column) -> Column:
    return F.coalesce(first_line.startswith("MSH"), F.lit(False))


def msh_field(first_line: Column, field_no: int) -> Column:
    """MSH-``field_no`` as written, NULL when absent, empty, or not an MSH line."""
    value = element(elements(first_line), field_no - 1)
    return F.when(starts_with_msh(first_line), F.nullif(value, F.lit("")))


def yyyymmdd_date(text: Column) -> Column:
    """Calendar day of the first 8 characters read as yyyyMMdd; NULL if not a real date."""
    head = F.substring(text, 1, 8)
    return F.when(
        head.rlike(r"^[0-9]{8}$"),
        F.try_to_date(head, "yyyyMMdd"))


def message_date(first_line: Column) -> Column:
    """MSH-7's calendar day; time, fraction and zone after the first 8 characters are ignored."""
    return yyyymmdd_date(msh_field(first_line, 7))


def pid_name(pid_line: Column) -> Column:
    """PID-5 with every ``^`` turned into one space, untrimmed; NULL without PID-5."""
    return F.translate(element(elements(pid_line), 5), "^", " ")


def pid_address(pid_line: Column) -> Column:
    """First four parts of PID-11 split on ``^`` and comma, joined by ', '; brackets removed."""
    pid11 = element(elements(pid_line), 11)
    parts = F.slice(F.split(pid11, r"[\^,]", -1), 1, 4)
    return F.when(pid11.isNotNull(), F.translate(F.array_join(parts, ", "), "[]", ""))


def pid_mrn(pid_line: Column) -> Column:
    """Medical record number: PID-3 before its first '~', then before its first '^'."""
    pid3 = element(elements(pid_line), 3)
    first_rep = F.substring_index(pid3, "~", 1)
    return F.nullif(F.substring_index(first_rep, "^", 1), F.lit(""))


def header_struct(lines: Column) -> Column:
    """Header columns of one message from its segment lines."""
    first = F.get(lines, F.lit(0))
    pid = first_segment(lines, "PID")
    return F.struct(
        msh_field(first, 10).alias("message_id"),
        message_date(first).alias("message_date"),
        pid_name(pid).alias("patient_name"),
        pid_address(pid).alias("patient_address"),
    )


# --------------------------------------------------------------------------
# Segment completeness
# --------------------------------------------------------------------------

def is_msh(seg_id: Column) -> Column:
    return F.coalesce(seg_id == F.lit("MSH"), F.lit(False))


def field_count(parts: Column, seg_id: Column) -> Column:
    """Field slots of a segment: elements minus the name, plus MSH-1 for MSH."""
    return (F.size(parts) - 1 + F.when(is_msh(seg_id), 1).otherwise(0)).cast("int")


def valued_count(parts: Column, seg_id: Column) -> Column:
    """Fields of non-zero length; for MSH, MSH-1 counts as valued."""
    n = F.size(F.array_remove(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), ""))
    return (n + F.when(is_msh(seg_id), 1).otherwise(0)).cast("int")


# --------------------------------------------------------------------------
# Fields, components and repetitions
# --------------------------------------------------------------------------

def field_entries(parts: Column, seg_id: Column) -> Column:
    """Non-empty fields as array<struct<field_id, field_value>>, in field order.

    Empty fields use up their number.  An MSH segment starts with MSH_1 = '|'.
    """
    shift = F.when(is_msh(seg_id), 2).otherwise(1)
    numbered = F.transform(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda v, i: F.when(F.length(v) > 0, F.struct(
            F.concat(seg_id, F.lit("_"), (i + shift).cast("string")).alias("field_id"),
            v.alias("field_value"))))
    valued = F.filter(numbered, lambda f: f.isNotNull())
    msh1 = F.array(F.struct(F.concat(seg_id, F.lit("_1")).alias("field_id"),
                            F.lit("|").alias("field_value")))
    return F.when(is_msh(seg_id), F.concat(msh1, valued)).otherwise(valued)


def is_repeating(field_id: Column, value: Column) -> Column:
    return value.contains(REPETITION_SEP) & (field_id != F.lit("MSH_2"))


def has_components(field_id: Column, value: Column) -> Column:
    """Non-repeating fields other than MSH_2 that hold a component separator."""
    return (~value.contains(REPETITION_SEP) & (field_id != F.lit("MSH_2"))
            & value.contains("^"))


def split_numbered(value: Column, sep_regex: str, prefix: Column, name_field: str = "field_id",
                   value_field: str = "field_value", suffix_ids: bool = True) -> Column:
    """Split ``value`` and keep the non-empty pieces with their 1-based position.

    With ``suffix_ids`` the id of a piece is ``prefix_m``; otherwise each
    piece carries ``prefix`` and its position as ``pos``.
    """
    pieces = F.transform(
        F.split(value, sep_regex, -1),
        lambda p, i: F.struct(
            (F.concat(prefix, F.lit("_"), (i + 1).cast("string")) if suffix_ids else prefix)
            .alias(name_field),
            p.alias(value_field),
            (i + 1).cast("int").alias("pos")))
    return F.filter(pieces, lambda p: F.length(p[value_field]) > 0)


def components(field_id: Column, value: Column) -> Column:
    """Non-empty components of a field as array<struct<field_id, field_value, pos>>."""
    return split_numbered(value, COMPONENT_SEP, field_id)


def repetitions(field_id: Column, value: Column) -> Column:
    """Non-empty repetitions as array<struct<field_id, field_value, pos>>; pos is the rep number."""
    return split_numbered(value, REPETITION_SEP, field_id, suffix_ids=False)
