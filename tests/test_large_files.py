"""Files read in several blocks give the same messages as files read whole."""

import pytest
from pyspark.sql import functions as F

from clinstream.operators.large_files import split_file_lines
from clinstream.operators.structure import split_messages
from clinstream.plans.catalog import table
from clinstream.sources.files import scan_file_lines, scan_message_files


@pytest.fixture(params=[97, 1000])
def small_blocks(spark, request):
    names = {"spark.sql.files.maxPartitionBytes": str(request.param), "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def same_messages(spark, folder):
    got = split_file_lines(scan_file_lines(spark, str(folder)))
    expected = split_messages(scan_message_files(spark, str(folder)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    return got


def test_borders_anywhere(spark, tmp_path, small_blocks):
    """Made-up files with blank, padded and very long lines, short chunks and text before the first header."""
    body = ["MSH|^~\\&|A", "PID|1||7", " OBX|1|" + "long " * 60, "", "MSH", "MSH|second", "NTE|é MSH in a text", "\t", "  MSH|padded", "ab"]
    files = {"cr": "\r".join(body * 9), "lf": "\n".join(body * 9) + "\n", "crlf": "\r\n".join(body * 9), "blank": "\n" * 300,
             "headless": "\n" * 250 + "NTE|no header\n" + "\n".join(body), "short": "ab\nMSH|x", "empty": "", "bare": "MSH\n" * 80 + "PID|1"}
    for name, text in files.items():
        (tmp_path / f"{name}.hl7").write_bytes(text.encode())
    same_messages(spark, tmp_path)


def test_one_file_takes_several_tasks(spark, tmp_path, small_tables):
    texts = [r.content for r in table(spark, small_tables, "hl7_files").select("content").orderBy("source").collect() if r.content]
    (tmp_path / "all.hl7").write_bytes("\n".join(texts).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(20_000))
    try:
        lines = scan_file_lines(spark, str(tmp_path))
        assert lines.select(F.spark_partition_id()).distinct().count() > 3
        assert same_messages(spark, tmp_path).count() > 100
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
