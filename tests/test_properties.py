"""Property checks on generated HL7-like text: never raises, matches the plain-Python version."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import reference_impl as ref
from clinstream.operators import structure

# Pieces for made-up message text: segment starts, separators, line ends, padding, words.
PIECES = ["MSH", "MSH|^~\\&|A||||20240102||ADT^A01|X1|P|2.5", "PID", "PID|1||9^^^^MR~8^^^^SS||",
          "OBX|1|TX|||", "|", "^", "~", "&", "\r", "\n", "\r\n", " ", "\t", "a", "Z9", "_",
          "20240230", "None", "é", "[x]", ","]

texts = st.lists(st.sampled_from(PIECES), max_size=40).map("".join)


def _tables(spark, files):
    df = spark.createDataFrame(list(files.items()), "source string, content string")
    texts_df = structure.split_messages(df)
    segs = structure.segment_table(texts_df)
    fields = structure.index_fields(structure.index_segments(texts_df))
    return texts_df, segs, fields


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=60))
def test_generated_text_matches_reference(spark, contents):
    files = {f"f{i}": c for i, c in enumerate(contents)}
    texts_df, segs, fields = _tables(spark, files)
    expected_msgs = Counter((s, i + 1, m) for s, c in files.items()
                            for i, m in enumerate(ref.split_file(c)))
    assert Counter(tuple(r) for r in texts_df.collect()) == expected_msgs
    got_segs = segs.collect()
    assert all(r.valued_count <= r.field_count for r in got_segs)
    expected_segs = Counter()
    expected_fields = Counter()
    for (s, no, m) in expected_msgs:
        h = ref.header(m)
        for seg in ref.segments(m):
            expected_segs[(s, no, h["message_id"], h["message_date"], h["patient_name"],
                           h["patient_address"], seg["segment_id"], seg["seq"],
                           seg["occurrence"], seg["segment_value"], seg["field_count"],
                           seg["valued_count"])] += 1
            for fid, val in ref.fields(seg["segment_id"], seg["segment_value"]):
                expected_fields[(s, no, seg["seq"], fid, val)] += 1
    assert Counter(tuple(r) for r in got_segs) == expected_segs
    assert Counter(tuple(r) for r in fields.collect()) == expected_fields


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=30))
def test_line_end_style_does_not_matter(spark, contents):
    base = {f"f{i}": c.replace("\r\n", "\r").replace("\n", "\r") for i, c in enumerate(contents)}
    styles = {}
    for name, c in base.items():
        styles[name + "-cr"] = c
        styles[name + "-lf"] = c.replace("\r", "\n")
        styles[name + "-crlf"] = c.replace("\r", "\r\n")
    texts_df, _, _ = _tables(spark, styles)
    by_style = {}
    for r in texts_df.collect():
        stem, style = r.source.rsplit("-", 1)
        by_style.setdefault(style, Counter())[(stem, r.message_no, r.message)] += 1
    assert by_style.get("cr", Counter()) == by_style.get("lf", Counter()) == \
        by_style.get("crlf", Counter())
