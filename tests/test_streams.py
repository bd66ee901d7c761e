"""Streams over landed files and the bus: restarts, file grouping and round trips."""

import os
from collections import Counter

import reference_impl as ref
from clinstream.operators import structure
from clinstream.plans import bus, codes
from clinstream.plans.catalog import table
from clinstream.sources.codes import read_code_csv, write_code_csv
from clinstream.sources.files import scan_message_files, stream_message_files
from clinstream.sources.segments import read_segments
from clinstream.streaming import files as file_streams

# Made-up message files for the tests; no real patient data.
FILES = {
    "a.hl7": "MSH|^~\\&|A||||20240101||ADT^A01|A1|P|2.5\rPID|1||9^^^^MR||Doe^Jo\r",
    "b.hl7": ("MSH|^~\\&|B||||20240102||ORU^R01|B1|P|2.5\nPID|1||8^^^^MR\nOBX|1|TX|||x_y\n\n"
              "MSH|^~\\&|B||||20240103||ORU^R01|B2|P|2.5\n"),
    "c.hl7": "  MSH|^~\\&|C||||bad||ADT^A08||P|2.5  \r\nOBX|1|NM|||5|\r\n",
    "d.hl7": "\"MSH|^~\\\\&|quoted\\r junk\"",
}


def _write(folder, names):
    os.makedirs(folder, exist_ok=True)
    for n in names:
        with open(os.path.join(folder, n), "w", encoding="utf-8", newline="") as fh:
            fh.write(FILES[n])


def _expected_segments(names):
    rows = []
    for n in names:
        for no, m in enumerate(ref.split_file(FILES[n]), start=1):
            for s in ref.segments(m):
                rows.append((n, no, s["seq"], s["segment_value"]))
    return Counter(rows)


def test_raw_folder_scan(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _write(folder, FILES)
    raw = scan_message_files(spark, folder)
    got = Counter((os.path.basename(r.source), r.message_no, r.seq, r.segment_value)
                  for r in structure.build_segment_table(raw).collect())
    assert got == _expected_segments(FILES)


def test_segment_stream_restart_equals_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    table_dir, checkpoint = str(tmp_path / "segments"), str(tmp_path / "ckpt")
    _write(landing, ["a.hl7", "b.hl7"])
    q = file_streams.start_segment_stream(stream_message_files(spark, landing, 1), table_dir,
                                          checkpoint, available_now=True)
    file_streams.run_to_end(q)
    _write(landing, ["c.hl7", "d.hl7"])
    q = file_streams.start_segment_stream(stream_message_files(spark, landing, 1), table_dir,
                                          checkpoint, available_now=True)
    file_streams.run_to_end(q)
    q = file_streams.start_segment_stream(stream_message_files(spark, landing, 3), table_dir,
                                          checkpoint, available_now=True)
    file_streams.run_to_end(q)
    got = Counter((os.path.basename(r.source), r.message_no, r.seq, r.segment_value)
                  for r in read_segments(spark, table_dir).collect())
    assert got == _expected_segments(FILES)


def test_publisher_records(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _write(folder, FILES)
    q = file_streams.start_publisher(stream_message_files(spark, folder, 2),
                                     str(tmp_path / "ckpt"), landing_dir=str(tmp_path / "bus"),
                                     available_now=True)
    file_streams.run_to_end(q)
    rows = file_streams.read_published(spark, str(tmp_path / "bus")).collect()
    expected = sum(len(ref.split_file(c)) for c in FILES.values())
    assert len(rows) == expected
    assert len({(r.source, r.message_no) for r in rows}) == expected
    assert all(r.topic == "hl7-messages" for r in rows)
    for r in rows:
        doc_id = ref.classify(bytes(r.value))[1]["id"]
        assert (r.key is None) == (doc_id is None)
        assert r.key is None or bytes(r.key).decode("utf-8") == doc_id


def test_code_csv_round_trip(spark, tmp_path):
    # Made-up dictionary rows with quotes, commas and line breaks.
    rows = [("1-1", "Glucose", "ACTIVE", 'Glu "fasting"; sugar, blood;\nline two'),
            ("2-2", None, None, None), ("3-3", "A,B", "TRIAL", ";;")]
    df = spark.createDataFrame(rows, "LOINC_NUM string, COMPONENT string, STATUS string, "
                                     "RELATEDNAMES2 string")
    path = str(tmp_path / "csv")
    write_code_csv(df, path)
    back = read_code_csv(spark, path)
    assert back.columns == ["loinc_num", "component", "status", "relatednames2"]
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)
    prepared = codes.load_code_dictionary(spark, path, str(tmp_path / "prepared"))
    terms = {r.code: r.terms for r in prepared.collect()}
    assert terms == {"1-1": ["Glufasting", "sugarblood", "linetwo"], "2-2": [], "3-3": []}
