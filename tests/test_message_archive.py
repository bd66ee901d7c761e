"""The message archive against plain Python over the same messages, and what repeated loads do."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clinstream.plans import bus, messages
from clinstream.sources.message_archive import MessageArchive, feed_arrivals, file_arrivals

PADDING = " \t\n\x0b\x0c\r"


def expected(spark, tables):
    landed = defaultdict(set)
    for row in messages.landed_files(spark, tables).select("source", "landed_at").collect():
        landed[row.source].add(row.landed_at)
    files, records, times = defaultdict(set), defaultdict(set), defaultdict(set)
    for row in messages.messages(spark, tables).collect():
        files[row.message].add((row.source, row.message_no))
        times[row.message] |= landed[row.source]
    lines = defaultdict(dict)
    for row in bus.feed_segments(spark, tables).collect():
        lines[row.partition, row.offset][row.position] = (row.segment_value or "").strip(PADDING)
    for row in bus.decode_feed_documents(spark, tables).collect():
        kept = [line for _, line in sorted(lines[row.partition, row.offset].items()) if line]
        if kept:
            records["\r".join(kept)].add((row.partition, row.offset))
            times["\r".join(kept)].add(row.arrival)
    return sorted((text, min(times[text]), len(files[text]), len(records[text])) for text in times)


def rows(archive):
    return sorted(map(tuple, archive.collect()))


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_each_message_is_held_once(spark, tables, request, tmp_path):
    tables = request.getfixturevalue(tables)
    found = rows(bus.build_message_archive(spark, tables, str(tmp_path / "archive")))
    assert found == expected(spark, tables)
    assert rows(bus.build_message_archive(spark, tables, str(tmp_path / "archive"))) == found


def test_order_of_loads_does_not_matter(spark, small_tables, tmp_path):
    files, feed = messages.landed_files(spark, small_tables), bus.feed(spark, small_tables)
    late = F.crc32("source") % 2 == 0
    archive = MessageArchive(spark, str(tmp_path / "archive"))
    assert archive.read().collect() == []
    for load in (feed_arrivals(feed), file_arrivals(files.where(late)), file_arrivals(files)):
        archive.add(load)
    assert rows(archive.read()) == expected(spark, small_tables)
    assert spark.read.parquet(f"{archive.root}/texts").count() == archive.read().count()


def test_message_that_came_both_ways(spark, small_tables, tmp_path):
    """Bus records made from the landed files' own messages meet them in the archive."""
    files = messages.landed_files(spark, small_tables)
    made = (messages.message_documents(spark, small_tables)
            .select(F.lit(3).alias("partition"), F.xxhash64("source", "message_no").alias("offset"), F.encode("document", "UTF-8").alias("value"),
                    F.lit("1999-01-01 00:00:00").cast("timestamp").alias("timestamp")))
    feed = bus.feed(spark, small_tables).limit(0).unionByName(made, allowMissingColumns=True)
    archive = MessageArchive(spark, str(tmp_path / "archive"))
    archive.add(file_arrivals(files))
    before = {r.message: r for r in archive.read().collect()}
    archive.add(feed_arrivals(feed))
    after = {r.message: r for r in archive.read().collect()}
    assert after.keys() == before.keys()
    assert all(r.n_files == before[m].n_files and r.n_records in (0, r.n_files) for m, r in after.items())
    assert all(r.first_arrival.year == 1999 for r in after.values() if r.n_records)
    assert sum(r.n_records for r in after.values()) == made.count() > 0
