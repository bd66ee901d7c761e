"""Care tables, note phrases and bus alerts against brute-force Python versions."""

import datetime as dt
import hashlib
import hmac
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import reference_impl as ref
from clinstream.operators import care
from clinstream.operators.feed import classify_records
from clinstream.plans import bus, codes, messages
from clinstream.plans.catalog import table


def element(line, n):
    parts = line.split("|")
    return (parts[n] if len(parts) > n else "") or None


def record_number(lines):
    pid = next((line for line in lines if ref.seg_name(line) == "PID"), "")
    return (element(pid, 3) or "").split("~")[0].split("^")[0] or None


@pytest.fixture(scope="module", params=["medium", "odd"])
def tables_dir(request, medium_tables, odd_tables):
    return medium_tables if request.param == "medium" else odd_tables


@pytest.fixture(scope="module")
def lines(spark, tables_dir):
    """(source, message_no, seq, message_id, message_date, mrn, segment_id, line) of all segments."""
    rows = []
    for source, content in table(spark, tables_dir, "hl7_files").select("source", "content").collect():
        for no, message in enumerate(ref.split_file(content), 1):
            head, parts = ref.header(message), message.split("\r")
            rows += [(source, no, seq, head["message_id"], head["message_date"], record_number(parts), ref.seg_name(line), line)
                     for seq, line in enumerate(parts, 1)]
    return rows


def test_patient_problem_list(spark, tables_dir, lines):
    found = defaultdict(set)
    for source, no, _, _, day, mrn, name, line in lines:
        if name in ("DG1", "AL1") and mrn and element(line, 3):
            found[mrn, "diagnosis" if name == "DG1" else "allergy", element(line, 3)].add((source, no, day))
    expected = {(*key, len(seen), min((s[2] for s in seen if s[2]), default=None), max((s[2] for s in seen if s[2]), default=None))
                for key, seen in found.items()}
    assert Counter(map(tuple, messages.patient_problem_list(spark, tables_dir).collect())) == Counter(expected)


def test_outcomes_by_disease(spark, tables_dir, lines):
    onset = {}
    for *_, day, mrn, name, line in lines:
        disease = re.split("[.^]", element(line, 3) or "")[0]
        if name == "DG1" and mrn and day and disease:
            onset[disease, mrn] = min(day, onset.get((disease, mrn), day))
    results, stays = defaultdict(list), defaultdict(list)
    for *_, day, mrn, name, line in lines:
        if name == "OBX" and day:
            results[mrn].append((day, element(line, 8) not in (None, "N")))
    for r in messages.hospital_stays(spark, tables_dir).select("mrn", F.unix_seconds("admitted_at").alias("at"), "stay_minutes").collect():
        stays[r.mrn].append((dt.datetime.fromtimestamp(r["at"], dt.timezone.utc).date(), r.stay_minutes))
    expected = {}
    for disease in {d for d, _ in onset}:
        begun = {m: day for (d, m), day in onset.items() if d == disease}
        seen = [(day >= begun[m], bad) for m in begun for day, bad in results[m]]
        after = [minutes for m in begun for day, minutes in stays[m] if day >= begun[m]]
        ended = [m for m in after if m is not None]
        expected[disease] = (len(begun), seen.count((False, True)) + seen.count((False, False)), seen.count((False, True)),
                             seen.count((True, True)) + seen.count((True, False)), seen.count((True, True)), len(after),
                             pytest.approx(sum(ended) / len(ended)) if ended else None)
    got = {r[0]: tuple(r[1:]) for r in messages.outcomes_by_disease(spark, tables_dir).collect()}
    assert got == expected and got


def test_lab_results_table(spark, tables_dir, lines):
    components = defaultdict(set)
    for code, component in table(spark, tables_dir, "code_dictionary").select("loinc_num", "component").collect():
        components[code].add(component)
    got = {(r.source, r.message_no, r.seq): r for r in messages.build_lab_results_table(spark, tables_dir).collect()}
    obx = [row for row in lines if row[6] == "OBX"]
    assert len(got) == len(obx)
    for source, no, seq, message_id, day, mrn, _, line in obx:
        r = got[source, no, seq]
        code = (element(line, 3) or "").split("^")[0] or None
        assert (r.message_id, r.message_date, r.mrn, r.code) == (message_id, day, mrn, code)
        assert r.components == sorted(c for c in components.get(code, ()) if code is not None and c is not None)
        assert [r.value_type, r.value, r.units, r.reference_range, r.abnormal_flag] == [element(line, n) for n in (2, 5, 6, 7, 8)]
        text = (r.value or "").strip(" \t\n\v\f\r")
        numeric = r.value_type == "NM" and re.fullmatch(r"[-+]?[0-9]+([.][0-9]+)?", text)
        assert r.numeric_value == (float(text) if numeric else None)


def test_pseudonymized_copy(spark, tables_dir, lines):
    expected = Counter()
    for source, no, seq, message_id, day, mrn, name, line in lines:
        if name in care.SHARED_SEGMENTS:
            key = hmac.new(b"made up", mrn.encode(), hashlib.sha256).hexdigest() if mrn else None
            if name == "PID":
                line = "|".join(part if n in (0, 1, 8) else "" for n, part in enumerate(line.split("|")))
            expected[source, no, seq, message_id, day, key, name, line] += 1
    assert Counter(map(tuple, messages.pseudonymize_segment_table(spark, tables_dir, "made up").collect())) == expected


def test_plan_does_not_show_the_secret(spark):
    """Plans go to Spark's event log, so they must be the same for any secret."""
    rows = spark.createDataFrame([("1",)], "mrn string")
    plans = [re.sub(r"#\d+|ExistingRDD|\d+", "", care.with_keyed_digest(rows, "mrn", secret, "key")._jdf.queryExecution().toString())
             for secret in (b"made up", b"another made up one")]
    assert plans[0] == plans[1] and "_inner" in plans[0]


def test_note_phrase_weights(spark, tables_dir):
    visits = codes.remove_stop_words(spark, tables_dir).collect()
    counts = {(v.source, v.message_no, v.seq): Counter(f"{a} {b}" for a, b in zip(v.terms, v.terms[1:])) for v in visits}
    holders = Counter(phrase for found in counts.values() for phrase in found)
    expected = {(*key, phrase): (n, n * math.log((len(visits) + 1) / (holders[phrase] + 1)))
                for key, found in counts.items() for phrase, n in found.items()}
    got = {(r.source, r.message_no, r.seq, r.phrase): (r["count"], r.weight) for r in codes.note_phrase_weights(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == n and math.isclose(got[k][1], w, abs_tol=1e-9) for k, (n, w) in expected.items())


def test_hospital_stays(spark):
    # Messages made up for this test.
    def message(kind, at, mrn="7", facility="A"):
        return f"MSH|^~\\&|x|{facility}|||||ADT^{kind}|1\rEVN||{at}\rPID|||{mrn}^^^X"

    texts = [message("A01", "202401010800"), message("A01", "202401010800"), message("A03", "202401010800"),
             message("A03", "202401020900"), message("A03", "202401030900"),
             message("A01", "202401050000"), message("A01", "202401060000"), message("A03", "202401060000", facility=""),
             message("A03", "202401060000"), message("A01", "202413010000"), message("A01", "202401012500"), message("A01", "2024", "8"),
             message("A01", "202402010000", facility=""), message("A03", "20240201000159", facility=""), message("A08", "202401011200")]
    rows = care.hospital_stays(spark.createDataFrame([("f", n, text) for n, text in enumerate(texts)], "source string, message_no int, message string"))
    at = lambda *x: dt.datetime(2024, *x)
    assert Counter(map(tuple, rows.collect())) == Counter([
        ("7", "A", at(1, 1, 8), at(1, 2, 9), 1500), ("7", "A", at(1, 5), at(1, 6), 1440), ("7", "A", at(1, 6), None, None),
        ("7", None, at(2, 1), at(2, 1, 0, 1), 1)])


def test_abnormal_results_are_alerted_once(spark, tables_dir):
    records = {(r.partition, r.offset): r for r in bus.feed_segments(spark, tables_dir).where("segment_id = 'PID'")
               .orderBy("partition", "offset", "position", ascending=False).collect()}
    expected = set()
    for r in bus.feed_segments(spark, tables_dir).where("segment_id = 'OBX'").collect():
        line, pid = r.segment_value or "", records.get((r.partition, r.offset))
        if element(line, 8) not in (None, "N"):
            mrn = record_number([pid.segment_value or ""]) if pid else None
            expected.add((r.message_id, mrn, r.patient_name, r.message_date, r.position, (element(line, 3) or "").split("^")[0] or None,
                          element(line, 5), element(line, 6), element(line, 8)))
    assert Counter(map(tuple, bus.stream_abnormal_results(spark, tables_dir).collect())) == Counter(expected)


def test_patients_by_record_number(spark, tables_dir):
    docs = {(r.partition, r.offset): r for r in bus.decode_feed_documents(spark, tables_dir).collect()}
    first = {}
    for r in bus.feed_segments(spark, tables_dir).where("segment_id = 'PID'").orderBy("position").collect():
        first.setdefault((r.partition, r.offset), r.segment_value or "")
    latest = {}
    for at in sorted(first, key=lambda at: (docs[at].arrival, *at)):
        latest[record_number([first[at]])] = docs[at]
    latest.pop(None, None)
    expected = {(mrn, r.patient_name, r.patient_address, r.message_id, r.message_date, r.arrival) for mrn, r in latest.items()}
    assert Counter(map(tuple, bus.ingest_patients_by_record_number(spark, tables_dir).collect())) == Counter(expected)
