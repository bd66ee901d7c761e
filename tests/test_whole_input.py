"""Nothing of the input is lost: folders of part files, long chains, odd records, odd names."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinstream.operators.feed import classify_records
from clinstream.operators.patients import link_identifiers
from clinstream.plans import bus
from clinstream.plans.catalog import table
from clinstream.sources.codes import read_code_csv, write_code_csv
from clinstream.sources.segments import read_segments, write_segments


def rows(df):
    return Counter(str(r) for r in df.collect())


def test_stream_reads_a_folder_of_part_files(spark, small_tables, tmp_path):
    for name in ("hl7_feed", "patient_contacts"):
        table(spark, small_tables, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rows(bus.ingest_feed_patients(spark, str(tmp_path))) == rows(bus.ingest_feed_patients(spark, small_tables))


def test_long_chain_of_identifiers_is_one_component(spark):
    links = [(i, f"MR:{i + k:03d}") for i in range(60) for k in (0, 1)]
    found = link_identifiers(spark.createDataFrame(links, "group int, identifier string")).collect()
    assert {(r.component_id, r.component_size) for r in found} == {("MR:000", 61)}


GOOD = {"id": "a", "segments": [{"_id": "MSH", "Val": "MSH|"}]}


@pytest.mark.parametrize("text, reason", [
    (json.dumps(GOOD), None), (json.dumps(GOOD) + " x", "unparseable"), (json.dumps(GOOD) * 2, "unparseable"),
    (json.dumps(GOOD) + "," + json.dumps(GOOD), "unparseable"), (json.dumps(GOOD).replace('"', "'"), "unparseable"),
    ('{"id": NaN, "segments": [{"_id": "MSH"}]}', "unparseable"), ('{"id": "a", "segments": {"_id": 5}}', "unparseable"),
    ('{"id": "a", "segments": "[{}]"}', "unparseable"), ('{"id": "a", "segments": [5]}', "unparseable"),
    ('{"id": "a", "segments": [{"_id": 5, "_id": 6}]}', None), ('{"id": "a", "segments": []}', "no_segments"),
    ('{"id": "a", "segments": null}', "no_segments"), ('{"id": "a"}', "no_segments"), ("[]", "unparseable"), ("5", "unparseable"), ("", "empty")])
def test_one_record_never_stops_the_batch(spark, text, reason):
    # Made-up records, most of them deliberately broken.
    feed = spark.createDataFrame([(0, 1, text)], "partition int, offset long, text string").select(
        "partition", "offset", F.encode("text", "UTF-8").alias("value"), F.current_timestamp().alias("timestamp"))
    assert [r.reason for r in classify_records(feed).collect()] == [reason]


def test_any_segment_name_is_stored(spark, small_tables, tmp_path):
    from clinstream.plans.messages import segments
    some = segments(spark, small_tables).limit(50)
    odd = [("", "|text"), ("x" * 250, "x" * 250), ("a/b=c", "a/b=c|1"), ("__HIVE_DEFAULT_PARTITION__", "__HIVE_DEFAULT_PARTITION__")]
    for name, value in odd:
        some = some.union(some.limit(1).withColumns({"segment_id": F.lit(name), "segment_value": F.lit(value)}))
    some = some.persist()
    write_segments(some, str(tmp_path / "s"))
    assert rows(read_segments(spark, str(tmp_path / "s"))) == rows(some)
    assert rows(read_segments(spark, str(tmp_path / "s"), "OBX")) == rows(some.where("segment_id = 'OBX'"))


def test_code_csv_keeps_padding_and_empty_values(spark, tmp_path):
    values = [("1", " padded "), ("2", ""), ("3", None), ("4", '"q", x'), ("5", "\tline\nbreak ")]
    write_code_csv(spark.createDataFrame(values, "CODE string, NAME string"), str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in read_code_csv(spark, str(tmp_path / "csv")).collect()) == values
