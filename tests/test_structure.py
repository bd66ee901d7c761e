"""Message structuring: hand-written cases and brute-force comparison on real tables."""

import datetime as dt
import json
import os

import pytest

import reference_impl as ref
from clinstream.operators import structure
from clinstream.plans import messages as jobs
from clinstream.plans.catalog import table
from clinstream.sources.segments import read_segments, write_segments

# Made-up messages for the tests; no real patient data.
WORKED = ("MSH|^~\\&|LAB||||202403051015||ORU^R01|C42|P|2.5\r"
          "PID|1||77^^MR~~88||Rivera^Sam^||||||9 Oak Rd^^Dover^DE^19901\r"
          "OBX|1|TX|||Patient reports sore_throat - no fever.\r"
          "OBX|2|NM|||37|")


def files_df(spark, rows):
    return spark.createDataFrame(rows, "source string, content string")


def test_worked_example(spark):
    texts = structure.split_messages(files_df(spark, [("f1", WORKED)]))
    header = structure.message_header(texts).collect()[0]
    assert header["message_id"] == "C42"
    assert header["message_date"] == dt.date(2024, 3, 5)
    assert header["patient_name"] == "Rivera Sam "
    assert header["patient_address"] == "9 Oak Rd, , Dover, DE"
    segs = structure.segment_table(texts).orderBy("seq").collect()
    assert [(r.seq, r.segment_id, r.occurrence, r.field_count, r.valued_count) for r in segs] == [
        (1, "MSH", 1, 12, 8), (2, "PID", 1, 11, 4), (3, "OBX", 1, 5, 3), (4, "OBX", 2, 6, 3)]
    fields = structure.index_fields(structure.index_segments(texts))
    pid_fields = [r.field_id for r in fields.where("seq = 2").collect()]
    assert pid_fields == ["PID_1", "PID_3", "PID_5", "PID_11"]
    comps = structure.field_components(fields).where("seq = 2").collect()
    assert [r.field_id for r in comps] == ["PID_5_1", "PID_5_2", "PID_11_1", "PID_11_3",
                                           "PID_11_4", "PID_11_5"]
    reps = structure.field_repetitions(fields)
    assert [(r.field_id, r.rep, r.field_value) for r in reps.collect()] == [
        ("PID_3", 1, "77^^MR"), ("PID_3", 3, "88")]
    rc = structure.repetition_components(reps).collect()
    assert [(r.field_id, r.rep, r.field_value) for r in rc] == [("PID_3_1", 1, "77"),
                                                                 ("PID_3_3", 1, "MR")]


def test_document_layout(spark):
    texts = structure.split_messages(files_df(spark, [("f1", WORKED)]))
    doc = json.loads(structure.message_documents(texts).collect()[0]["document"])
    assert doc["id"] == "C42" and doc["date"] == "2024-03-05 00:00:00"
    pid = doc["segments"][1]
    assert [f["_id"] for f in pid["Fields"]] == ["PID_1", "PID_3", "PID_5", "PID_5_1", "PID_5_2",
                                                 "PID_11", "PID_11_1", "PID_11_3", "PID_11_4",
                                                 "PID_11_5"]
    reps = pid["Fields"][1]["Repetitions"]
    assert [(r["_id"], r["Val"], r["Rep"]) for r in reps] == [
        ("PID_3", "77^^MR", 1), ("PID_3_1", "77", 1), ("PID_3_3", "MR", 1), ("PID_3", "88", 3)]
    assert "Repetitions" not in pid["Fields"][0]


def test_missing_header_values_are_json_null(spark):
    texts = structure.split_messages(files_df(spark, [("f", "MSH|^~\\&|A\rOBX|1")]))
    doc = json.loads(structure.message_documents(texts).collect()[0]["document"])
    assert doc["id"] is None and doc["name"] is None and "address" in doc


def test_splitting_edge_cases(spark):
    content = ("  MSH|^~\\&|A||||20240102||ADT^A01|X1|P|2.5  \r\n\r\n"
               "PID|1\nMSH|^~\\&|B|||||2024013||ADT^A01|X2|P|2.5\r"
               "\t\r\nOBX|1|TX|||a_b\r\nMSH\rPV1|x")
    texts = structure.split_messages(files_df(spark, [("f", content), ("g", "  \r\n "),
                                                      ("h", "ZZZ|1\rMSH|^~\\&|C")]))
    got = sorted((r.source, r.message_no, r.message) for r in texts.collect())
    expected = sorted((s, i + 1, m) for s, c in [("f", content), ("g", "  \r\n "),
                                                 ("h", "ZZZ|1\rMSH|^~\\&|C")]
                      for i, m in enumerate(ref.split_file(c)))
    assert got == expected
    assert [m for s, _, m in got if s == "f"][2] == "MSH\rPV1|x"


def test_dates_and_patients(spark):
    rows = [
        ("a", "MSH|^~\\&|A||||20240230||T|ID1"),  # impossible date
        ("b", "MSH|^~\\&|A||||202403051015.1234+0100||T|ID2"),
        ("c", "MSH|^~\\&|A||||20240305||T|ID3\rPID|1||x||N1\rPID|2||y||N2|||||^^^^5"),
        ("d", "MSH|^~\\&|A||||2024||T|\rPID|1||x||^Sam^|||||| [Main], St^^X"),
        ("e", "ZZZ|not a header"),
    ]
    texts = structure.split_messages(files_df(spark, rows))
    got = {r.source: r for r in structure.message_header(texts).collect()}
    assert got["a"].message_date is None
    assert got["b"].message_date == dt.date(2024, 3, 5)
    assert got["c"].patient_name == "N1" and got["c"].patient_address is None
    assert got["d"].message_id is None and got["d"].message_date is None
    assert got["d"].patient_name == " Sam " and got["d"].patient_address == " Main,  St, , X"
    assert got["e"].message_id is None
    flags = {(r.source, r.problem) for r in structure.flag_malformed_messages(texts).collect()}
    assert ("e", "no_msh") in flags and ("e", "no_pid") in flags
    assert ("a", "no_date") in flags and ("d", "no_control_id") in flags
    assert ("c", "no_address") in flags and ("b", "no_pid") in flags


def _expected_tables(files):
    msgs, heads, segs, flds, comps, reps, rcomps = [], {}, [], [], [], [], []
    for source, content in files:
        for no, m in enumerate(ref.split_file(content), start=1):
            msgs.append((source, no, m))
            heads[(source, no)] = ref.header(m)
            for s in ref.segments(m):
                segs.append((source, no, s["seq"], s["segment_id"], s["occurrence"],
                             s["segment_value"], s["field_count"], s["valued_count"]))
                for fid, val in ref.fields(s["segment_id"], s["segment_value"]):
                    flds.append((source, no, s["seq"], fid, val))
                    comps += [(source, no, s["seq"], c, v) for c, v in ref.components(fid, val)]
                    for rid, k, rv in ref.repetitions(fid, val):
                        reps.append((source, no, s["seq"], rid, k, rv))
                        rcomps += [(source, no, s["seq"], c, kk, v)
                                   for c, kk, v in ref.repetition_components(rid, k, rv)]
    return msgs, heads, segs, flds, comps, reps, rcomps


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_against_brute_force(spark, medium_tables, odd_tables, which):
    tables_dir = medium_tables if which == "medium" else odd_tables
    if not os.path.isdir(tables_dir):
        pytest.skip("tables not present")
    files = [(r.source, r.content) for r in jobs.landed_files(spark, tables_dir).collect()]
    msgs, heads, segs, flds, comps, reps, rcomps = _expected_tables(files)
    assert sorted(tuple(r) for r in jobs.split_messages(spark, tables_dir).collect()) == sorted(msgs)
    got_heads = {(r.source, r.message_no): r.asDict() for r in
                 structure.message_header(jobs.messages(spark, tables_dir)).collect()}
    assert set(got_heads) == set(heads)
    for k, h in heads.items():
        g = got_heads[k]
        assert (g["message_id"], g["message_date"], g["patient_name"], g["patient_address"]) == (
            h["message_id"], h["message_date"], h["patient_name"], h["patient_address"]), k
    got_segs = sorted(
        (r.source, r.message_no, r.seq, r.segment_id, r.occurrence, r.segment_value,
         r.field_count, r.valued_count) for r in jobs.segments(spark, tables_dir).collect())
    assert got_segs == sorted(segs)
    assert sorted(tuple(r) for r in jobs.index_fields(spark, tables_dir).collect()) == sorted(flds)
    assert sorted(tuple(r) for r in jobs.field_components(spark, tables_dir).collect()) == \
        sorted(comps)
    assert sorted(tuple(r) for r in jobs.field_repetitions(spark, tables_dir).collect()) == \
        sorted(reps)
    assert sorted(tuple(r) for r in jobs.repetition_components(spark, tables_dir).collect()) == \
        sorted(rcomps)


def test_stored_segment_table_round_trip(spark, small_tables, tmp_path):
    built = jobs.build_segment_table(spark, small_tables, out_dir=str(tmp_path / "segs"))
    direct = jobs.segments(spark, small_tables)
    assert built.exceptAll(direct).count() == 0 and direct.exceptAll(built).count() == 0
    again = jobs.build_segment_table(spark, small_tables, out_dir=str(tmp_path / "segs"))
    assert again.count() == direct.count()


def test_documents_round_trip(spark, small_tables, tmp_path):
    out = str(tmp_path / "docs")
    docs = jobs.convert_message_files(spark, small_tables, out_dir=out)
    written = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert len(written) == docs.count()
    segs = {(r.source, r.message_no): r for r in jobs.message_documents(
        spark, small_tables).collect()}
    one = next(iter(segs.values()))
    parsed = json.loads(one.document)
    assert set(parsed) == {"id", "date", "name", "address", "segments"}


def _expected_document(m):
    h = ref.header(m)
    segs = []
    for s in ref.segments(m):
        entries = []
        for fid, val in ref.fields(s["segment_id"], s["segment_value"]):
            entry = {"_id": fid, "Val": val}
            reps = ref.repetitions(fid, val)
            if reps:
                entry["Repetitions"] = [
                    item for rid, k, rv in reps
                    for item in [{"_id": rid, "Val": rv, "Rep": k}]
                    + [{"_id": c, "Val": cv, "Rep": kk}
                       for c, kk, cv in ref.repetition_components(rid, k, rv)]]
            entries.append(entry)
            entries += [{"_id": c, "Val": cv} for c, cv in ref.components(fid, val)]
        segs.append({"_id": s["segment_id"], "Rep": s["occurrence"], "Seq": s["seq"],
                     "Val": s["segment_value"], "FC": s["field_count"], "VF": s["valued_count"],
                     "Fields": entries})
    date = h["message_date"].strftime("%Y-%m-%d 00:00:00") if h["message_date"] else None
    return {"id": h["message_id"], "date": date, "name": h["patient_name"],
            "address": h["patient_address"], "segments": segs}


def test_documents_equal_python_version(spark, medium_tables):
    files = [(r.source, r.content) for r in jobs.landed_files(spark, medium_tables).collect()]
    expected = {(s, i + 1): _expected_document(m) for s, c in files
                for i, m in enumerate(ref.split_file(c))}
    got = {(r.source, r.message_no): json.loads(r.document)
           for r in jobs.message_documents(spark, medium_tables).collect()}
    assert got.keys() == expected.keys()
    for key, doc in expected.items():
        assert got[key] == doc, key


def test_converter_reproduces_bus_documents(spark, medium_tables):
    """Bus documents rebuilt into HL7 text convert back into the same documents."""
    docs = {}
    for r in table(spark, medium_tables, "hl7_feed").collect():
        reason, doc = ref.classify(r.value)
        if reason is None and all(isinstance(s.get("Val"), str) for s in doc["segments"]):
            docs[f"{r.partition}-{r.offset}"] = doc
    texts = [(k, "\r".join(s["Val"] for s in d["segments"])) for k, d in docs.items()]
    df = spark.createDataFrame(texts, "source string, content string")
    ours = {r.source: json.loads(r.document)
            for r in structure.message_documents(structure.split_messages(df))
            .where("message_no = 1").collect()}
    assert len(docs) > 0 and ours.keys() == docs.keys()
    for key, doc in docs.items():
        expected = {k: (None if doc.get(k) == "None" else doc.get(k))
                    for k in ("id", "date", "name", "address")}
        expected["segments"] = doc["segments"]
        assert ours[key] == expected, key


def test_rebalanced_segment_write_keeps_rows(spark, small_tables, tmp_path):
    direct = jobs.segments(spark, small_tables)
    write_segments(direct, str(tmp_path / "s"), rebalance=True)
    back = read_segments(spark, str(tmp_path / "s"))
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
