"""Profiles, patient views and bus monitoring against brute-force Python versions."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

import reference_impl as ref
from clinstream.plans import bus
from clinstream.plans import messages as jobs
from clinstream.plans.catalog import table


@pytest.fixture(scope="module", params=["medium", "odd"])
def case(request, spark, medium_tables, odd_tables):
    tables_dir = medium_tables if request.param == "medium" else odd_tables
    if not os.path.isdir(tables_dir):
        pytest.skip("tables not present")
    files = [(r.source, r.content) for r in table(spark, tables_dir, "hl7_files").collect()]
    msgs = []
    for source, content in files:
        for no, m in enumerate(ref.split_file(content), start=1):
            h = ref.header(m)
            lines = m.split("\r")
            pid = next((ln for ln in lines if ref.seg_name(ln) == "PID"), None)
            mrn = None
            if pid is not None:
                p = pid.split("|")
                if len(p) > 3:
                    mrn = p[3].split("~")[0].split("^")[0] or None
            msgs.append({"source": source, "message_no": no, "message": m, "mrn": mrn,
                         "segments": ref.segments(m), **h})
    return tables_dir, files, msgs


def test_patient_timeline(spark, case):
    tables_dir, _, msgs = case
    groups = defaultdict(list)
    for m in msgs:
        if m["message_date"] is None or m["patient_name"] is None:
            continue
        for s in m["segments"]:
            groups[(m["patient_name"], m["patient_address"])].append(
                (m["message_date"], m["source"], m["message_no"], s["seq"]))
    expected = {}
    for key, rows in groups.items():
        for step, r in enumerate(sorted(rows, key=lambda x: (x[0], x[1].encode(), x[2], x[3])),
                                 start=1):
            expected[(r[1], r[2], r[3])] = (key[0], key[1], step)
    got = {(r.source, r.message_no, r.seq): (r.patient_name, r.patient_address, r.step)
           for r in jobs.patient_timeline(spark, tables_dir).collect()}
    assert got == expected


def test_address_change_history(spark, case):
    tables_dir, _, msgs = case
    per = defaultdict(list)
    for m in msgs:
        if m["mrn"] is not None and m["message_date"] is not None:
            per[m["mrn"]].append((m["message_date"], m["source"].encode(), m["message_no"],
                                  m["patient_address"]))
    expected = {}
    for mrn, rows in per.items():
        rows.sort(key=lambda x: x[:3])
        runs = []
        for r in rows:
            if runs and runs[-1]["address"] == r[3]:
                runs[-1]["n"] += 1
            else:
                runs.append({"address": r[3], "from": r[0], "n": 1})
        for i, run in enumerate(runs):
            nxt = runs[i + 1]["from"] if i + 1 < len(runs) else None
            expected[(mrn, i + 1)] = (run["address"], run["from"], nxt, run["n"])
    got = {(r.mrn, r.run_no): (r.patient_address, r.valid_from, r.valid_to, r.n_messages)
           for r in jobs.address_change_history(spark, tables_dir).collect()}
    assert got == expected


def test_patient_history_and_latest_contact(spark, case):
    tables_dir, _, msgs = case
    per = defaultdict(list)
    for m in msgs:
        if m["mrn"] is not None:
            per[m["mrn"]].append(m)
    hist = {r.mrn: (r.n_messages, r.n_control_ids, r.n_files, r.first_date, r.last_date)
            for r in jobs.patient_message_history(spark, tables_dir).collect()}
    latest = {r.mrn: (r.patient_name, r.patient_address, r.message_id, r.message_date,
                      r.n_messages)
              for r in jobs.latest_patient_contact(spark, tables_dir).collect()}
    assert set(hist) == set(per) == set(latest)
    for mrn, ms in per.items():
        dates = [m["message_date"] for m in ms if m["message_date"] is not None]
        assert hist[mrn] == (len(ms), len({m["message_id"] for m in ms if m["message_id"]}),
                             len({m["source"] for m in ms}), min(dates, default=None),
                             max(dates, default=None))
        best = max(ms, key=lambda m: (m["message_date"] is not None,
                                      m["message_date"] or dt.date.min,
                                      m["source"].encode(), m["message_no"]))
        assert latest[mrn] == (best["patient_name"], best["patient_address"], best["message_id"],
                               best["message_date"], len(ms))


def test_link_identifiers_union_find(spark, case):
    tables_dir, _, msgs = case
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m in msgs:
        for s in m["segments"]:
            if s["segment_id"] != "PID":
                continue
            p = s["segment_value"].split("|")
            ids = []
            for rep in (p[3].split("~") if len(p) > 3 else []):
                c = rep.split("^")
                if len(c) > 4 and c[4] in ("MR", "SS") and c[0]:
                    ids.append(f"{c[4]}:{c[0]}")
            for i in ids:
                parent.setdefault(i, i)
            for a, b in zip(ids, ids[1:]):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[ra] = rb
    comps = defaultdict(list)
    for i in parent:
        comps[find(i)].append(i)
    expected = {}
    for members in comps.values():
        least = min(members, key=lambda x: x.encode())
        for i in members:
            expected[i] = (least, len(members))
    got = {r.identifier: (r.component_id, r.component_size)
           for r in jobs.link_patient_identifiers(spark, tables_dir).collect()}
    assert got == expected


def test_duplicate_files(spark, case):
    tables_dir, files, _ = case
    by_content = defaultdict(list)
    for source, content in files:
        by_content[content].append(source)
    expected = {min(v, key=str.encode): (sorted(v, key=str.encode), len(v),
                                         len(c.encode("utf-8")))
                for c, v in by_content.items() if len(v) >= 2}
    got = {r.first_source: (r.sources, r.n_files, r.size_bytes)
           for r in jobs.duplicate_files(spark, tables_dir).collect()}
    assert got == expected


def test_message_type_and_segment_profiles(spark, case):
    tables_dir, _, msgs = case
    types = defaultdict(list)
    for m in msgs:
        first = m["message"].split("\r")[0]
        mt = None
        if first.startswith("MSH"):
            p = first.split("|")
            mt = p[8] if len(p) > 8 and p[8] else None
        names = {s["segment_id"] for s in m["segments"]}
        types[mt].append((len(m["segments"]), "PID" in names, "OBX" in names))
    got = {r.message_type: (r.n_messages, round(r.avg_segments, 9), r.n_with_pid, r.n_with_obx)
           for r in jobs.message_type_profile(spark, tables_dir).collect()}
    assert got == {k: (len(v), round(sum(x[0] for x in v) / len(v), 9), sum(x[1] for x in v),
                       sum(x[2] for x in v)) for k, v in types.items()}
    segs = defaultdict(list)
    for m in msgs:
        for s in m["segments"]:
            segs[s["segment_id"]].append(((m["source"], m["message_no"]), s["field_count"],
                                          s["valued_count"]))
    got = {r.segment_id: (r.n_segments, r.n_messages,
                          None if r.avg_fill is None else round(r.avg_fill, 9), r.max_fields)
           for r in jobs.segment_completeness(spark, tables_dir).collect()}
    expected = {}
    for k, v in segs.items():
        fills = [vc / fc for _, fc, vc in v if fc > 0]
        expected[k] = (len(v), len({x[0] for x in v}),
                       round(sum(fills) / len(fills), 9) if fills else None, max(x[1] for x in v))
    assert got == expected


NUMERIC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _obx(msgs):
    for m in msgs:
        for s in m["segments"]:
            if s["segment_id"] == "OBX":
                p = s["segment_value"].split("|")
                yield m, s, p


def test_observation_profiles(spark, case):
    tables_dir, _, msgs = case
    stats, invalid = defaultdict(list), set()
    for m, s, p in _obx(msgs):
        if len(p) > 2 and p[2] == "NM":
            code = p[3].split("^")[0] if len(p) > 3 else ""
            value = p[5] if len(p) > 5 else None
            numeric = value is not None and NUMERIC.fullmatch(value.strip()) is not None
            if code:
                stats[code].append(float(value.strip()) if numeric else None)
            if not numeric:
                invalid.add((m["source"], m["message_no"], s["seq"], code or None, value))
    got = {r.code: (r.n_values, r.n_numeric, r.min_value, r.max_value,
                    None if r.mean_value is None else round(r.mean_value, 6))
           for r in jobs.observation_value_stats(spark, tables_dir).collect()}
    expected = {}
    for code, vals in stats.items():
        nums = [v for v in vals if v is not None]
        expected[code] = (len(vals), len(nums), min(nums, default=None), max(nums, default=None),
                          round(sum(nums) / len(nums), 6) if nums else None)
    assert got == expected
    got_invalid = {(r.source, r.message_no, r.seq, r.code, r.observation_value)
                   for r in jobs.invalid_numeric_observations(spark, tables_dir).collect()}
    assert got_invalid == invalid


def test_condition_outcomes_and_duplicates(spark, case):
    tables_dir, _, msgs = case
    cond = defaultdict(dict)
    dup = Counter()
    ids = {}
    for m, s, p in _obx(msgs):
        c = p[3] if len(p) > 3 else None
        v = p[5] if len(p) > 5 else None
        if c:
            cond[(c, v)][(m["source"], m["message_no"])] = m["message_date"]
        dup[(m["source"], m["message_no"], c, v)] += 1
        ids[(m["source"], m["message_no"])] = m["message_id"]
    expected = {}
    for k, per in cond.items():
        dates = [d for d in per.values() if d is not None]
        expected[k] = (len(per), min(dates, default=None), max(dates, default=None))
    got = {(r.condition, r.value): (r.n_messages, r.first_date, r.last_date)
           for r in jobs.condition_outcomes(spark, tables_dir).collect()}
    assert got == expected
    got_dup = {(r.source, r.message_no, r.condition, r.observation_value): (r.message_id, r.n)
               for r in jobs.duplicate_observations(spark, tables_dir).collect()}
    assert got_dup == {k: (ids[k[:2]], n) for k, n in dup.items() if n >= 2}


def test_unknown_codes(spark, case):
    tables_dir, _, msgs = case
    known = {r.loinc_num for r in table(spark, tables_dir, "code_dictionary").collect()}
    per = defaultdict(list)
    for m, s, p in _obx(msgs):
        code = p[3].split("^")[0] if len(p) > 3 else ""
        if code and code not in known:
            per[code].append((m["source"], m["message_no"]))
    got = {r.code: (r.n_segments, r.n_messages)
           for r in jobs.unknown_observation_codes(spark, tables_dir).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in per.items()}


def _accepted(spark, tables_dir):
    out = {}
    for r in table(spark, tables_dir, "hl7_feed").collect():
        reason, doc = ref.classify(r.value)
        out[(r.partition, r.offset)] = (r, reason, doc)
    return out


def _utc_day(ts):
    return ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()


def _first_msh(doc, i):
    s = doc["segments"][0]
    if s.get("_id") != "MSH" or not isinstance(s.get("Val"), str):
        return None
    p = s["Val"].split("|")
    return p[i] if len(p) > i and p[i] else None


def test_bus_monitoring(spark, case):
    tables_dir = case[0]
    recs = _accepted(spark, tables_dir)
    vol = defaultdict(lambda: [0, set()])
    totals, rejects = Counter(), Counter()
    for (p, o), (r, reason, doc) in recs.items():
        day = _utc_day(r.timestamp)
        totals[day] += 1
        if reason:
            rejects[(day, reason)] += 1
            continue
        key = (day, _first_msh(doc, 3), _first_msh(doc, 8))
        vol[key][0] += 1
        mid = ref.header_value(doc, "id")
        if mid is not None:
            vol[key][1].add(mid)
    got = {(r.arrival_date, r.facility, r.message_type): (r.n_messages, r.n_control_ids)
           for r in bus.message_volume_daily(spark, tables_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in vol.items()}
    got = {(r.arrival_date, r.reason): (r.n_rejects, r.n_total)
           for r in bus.rejected_feed_summary(spark, tables_dir).collect()}
    assert got == {k: (n, totals[k[0]]) for k, n in rejects.items()}


def test_approximate_jobs_within_bounds(spark, case):
    tables_dir = case[0]
    recs = _accepted(spark, tables_dir)
    delays, patients, named, records = defaultdict(list), defaultdict(set), Counter(), Counter()
    for (p, o), (r, reason, doc) in recs.items():
        if reason:
            continue
        day = _utc_day(r.timestamp)
        records[day] += 1
        name = ref.header_value(doc, "name")
        if name is not None:
            named[day] += 1
            patients[day].add((name, ref.header_value(doc, "address")))
        d = ref.doc_date(doc)
        if d is not None:
            delays[_first_msh(doc, 3)].append((day - d).days)
    rows = bus.approx_daily_patients(spark, tables_dir).collect()
    assert {r.arrival_date: r.n_records for r in rows} == dict(records)
    close = sum(1 for r in rows
                if abs(r.approx_patients - len(patients[r.arrival_date]))
                <= 0.05 * len(patients[r.arrival_date]))
    assert close >= 0.95 * len(rows)
    assert all(r.approx_patients <= named[r.arrival_date] for r in rows)
    for r in bus.arrival_delay_quantiles(spark, tables_dir).collect():
        vals = sorted(delays[r.facility])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * len(vals)) for k in ranks) <= 0.01 * len(vals) + 1


def test_field_value_profile(spark, case):
    tables_dir = case[0]
    recs = _accepted(spark, tables_dir)
    per = defaultdict(lambda: [0, set(), None, set()])
    for (p, o), (r, reason, doc) in recs.items():
        if reason:
            continue
        for s in doc["segments"]:
            for f in (s.get("Fields") or []):
                fid, val = f.get("_id"), f.get("Val")
                e = per[fid]
                e[0] += 1
                e[1].add((p, o))
                if val is not None:
                    e[2] = len(val) if e[2] is None else max(e[2], len(val))
                    e[3].add(val)
    rows = bus.field_value_profile(spark, tables_dir).collect()
    assert {r.field_id: (r.n_entries, r.n_messages, r.max_length) for r in rows} == {
        k: (v[0], len(v[1]), v[2]) for k, v in per.items()}
    close = sum(1 for r in rows if abs(r.approx_distinct - len(per[r.field_id][3]))
                <= 0.05 * len(per[r.field_id][3]))
    assert close >= 0.95 * len(rows)
