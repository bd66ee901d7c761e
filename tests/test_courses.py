"""Courses of care and streamed hospital stays, against plain Python and against the batch job."""

import random
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from clinstream.operators import care, sequences
from clinstream.plans import bus, messages
from clinstream.session import new_run_dir
from clinstream.streaming.stays import StayBoard


def has(days, wanted):
    """Whether the wanted types occur on successive days; taking the first possible day is always right."""
    for types in days:
        if wanted and wanted[0] in types:
            wanted = wanted[1:]
    return not wanted


def test_sequences_equal_a_plain_count(spark):
    rng = random.Random(3)
    rows = [(str(rng.randrange(40)), rng.randrange(9), rng.choice("AAAABBC")) for _ in range(230)]
    events = spark.createDataFrame(rows + rows[:30], "mrn string, n int, type string").select("mrn", F.date_add(F.lit("2024-01-01"), F.col("n")).alias("day"), "type")
    patients = defaultdict(lambda: defaultdict(set))
    for mrn, day, kind in rows:
        patients[mrn][day].add(kind)
    courses = [[days[d] for d in sorted(days)] for days in patients.values()]
    for share in (0.1, 0.5):
        expected = {}
        for length in range(2, 8):
            for wanted in product("ABC", repeat=length):
                n = sum(has(days, wanted) for days in courses)
                if n >= 5 and n / len(courses) >= share:
                    expected[" > ".join(wanted)] = (length, n, n / len(courses))
        found = {r["sequence"]: (r["length"], r["n_patients"], r["share"]) for r in sequences.common_sequences(events, share).collect()}
        assert {s: v for s, v in found.items() if v[0] < 8} == expected and expected


def test_events_of_messages(spark, small_tables):
    expected = set()
    for r in messages.patient_message_history(spark, small_tables).collect():
        expected.add(r.mrn)
    found = sequences.care_events(messages.messages(spark, small_tables)).collect()
    assert found and {r.mrn for r in found} <= expected and all(r.type and r.day for r in found)
    assert messages.common_care_sequences(spark, small_tables).columns == ["sequence", "length", "n_patients", "share"]


def test_streamed_stays_equal_the_batch_job(spark, medium_tables):
    """The same messages as texts, in any order, in several batches, some of them twice."""
    segments = bus.feed_segments(spark, medium_tables)
    texts = (segments.groupBy("partition", "offset").agg(F.array_join(F.array_sort(F.collect_list(F.struct("position", "segment_value")))["segment_value"], "\r").alias("message"))
             .select(F.lit("bus").alias("source"), F.lit(1).alias("message_no"), "message"))
    expected = sorted(map(str, care.hospital_stays(texts).collect()))
    assert expected and sorted(map(str, bus.stream_hospital_stays(spark, medium_tables).collect())) == expected
    board = StayBoard(spark, new_run_dir(spark, "stays"), compact_every=2)
    records = bus.feed(spark, medium_tables)
    for batch, part in enumerate((2, 0, 0, 1)):
        board.process_batch(records.where(F.pmod(F.hash("offset"), F.lit(3)) == part), batch)
    assert sorted(map(str, board.read().collect())) == expected
