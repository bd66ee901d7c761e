"""Compaction of the streamed segment table keeps its rows, and the stream goes on."""

from collections import Counter

from clinstream.plans import messages
from clinstream.plans.catalog import table
from clinstream.session import new_run_dir
from clinstream.sources.files import stream_landed_files
from clinstream.sources.segments import compact_segments, read_compacted_segments
from clinstream.streaming.files import run_to_end, start_segment_stream


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_compaction_between_arrivals(spark, medium_tables):
    root = new_run_dir(spark, "compaction")
    stored, compacted = f"{root}/table", f"{root}/compacted"
    files = table(spark, medium_tables, "hl7_files")

    def land(part):
        files.where(f"pmod(xxhash64(source), 2) = {part}").repartition(5).write.mode("append").parquet(f"{root}/landing")
        stream = stream_landed_files(spark, f"{root}/landing", max_files_per_trigger=1)
        run_to_end(start_segment_stream(stream, stored, f"{root}/checkpoint", available_now=True))

    read = lambda name=None: read_compacted_segments(spark, stored, compacted, name)
    land(0)
    before, many = rows(read()), len(read().inputFiles())
    compact_segments(spark, stored, compacted)
    assert before and rows(read()) == before and len(read().inputFiles()) < many
    land(1)
    everything = rows(messages.segments(spark, medium_tables))
    assert rows(read()) == everything
    compact_segments(spark, stored, compacted)
    once = sorted(read().inputFiles())
    compact_segments(spark, stored, compacted)
    assert rows(read()) == everything and sorted(read().inputFiles()) == once
    assert rows(read("OBX")) == rows(messages.segments(spark, medium_tables).where("segment_id = 'OBX'"))
