"""A stored word index over visit notes, for searches that read a few files instead of all messages.

``{root}/{load}/postings/bucket=B/``
    one row per visit and word, sorted by word.  A word's hash names its bucket, so a search
    opens the buckets of its words only, and there the row groups that may hold them.
``{root}/{load}/visits/part=P/``
    the visits themselves, in parts by source, to show what was found.
``{root}/{load}/files/``
    the sources that the load indexed.
``{root}/_log/``
    the newest entry lists the loads that readers see.  A load counts from its entry on, so one that fails
    leaves nothing visible.

``MERGED`` loads of one size are merged into one of the next size.  A row is therefore
rewritten a few times at most, and a search never opens many small loads.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstream.operators import structure, tables
from clinstream.operators.text import note_terms, query_terms
from clinstream.sources import storage

VISIT = ["source", "message_no", "seq"]
POSTING_COLUMNS = ["term", *VISIT, "positions", "n_terms"]
POSTINGS = "term string, source string, message_no int, seq int, positions array<int>, n_terms int, bucket int"
VISITS = "source string, message_no int, seq int, message_id string, patient_name string, message_date date, reason_for_visit string, part int"
#: Loads of one size that are merged into the next.
MERGED = 8


class NoteIndex:
    """The index stored under ``root``; ``buckets`` counts when the index is created and stays."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root = spark, root.rstrip("/")
        self.buckets = self._state()[1].get("buckets", buckets)

    def _state(self) -> tuple[int, dict]:
        latest = storage.latest_version(self.spark, f"{self.root}/_log")
        return (latest[0], json.loads(latest[1])) if latest else (0, {"loads": []})

    def _commit(self, version: int, loads: list[dict]) -> None:
        storage.commit_version(self.spark, f"{self.root}/_log", version + 1, json.dumps({"buckets": self.buckets, "loads": loads}))

    def _read(self, loads: list[dict], table: str, schema: str) -> DataFrame:
        if not loads:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, [self.spark.read.schema(schema).parquet(f"{self.root}/{load['name']}/{table}") for load in loads])

    def _write(self, load: str, table: str, rows: DataFrame) -> DataFrame:
        """Store a table of one load and read it back.  Large buckets are split over several tasks and files."""
        folder, order = {"postings": ("bucket", ["term", *VISIT]), "visits": ("part", VISIT)}[table]
        path = f"{self.root}/{load}/{table}"
        rows.hint("rebalance", folder).sortWithinPartitions(folder, *order).write.partitionBy(folder).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _bucket(self, value):
        return F.pmod(F.xxhash64(value), F.lit(self.buckets)).cast("int")

    def files(self) -> DataFrame:
        """The sources that the index holds."""
        return self._read(self._state()[1]["loads"], "files", "source string")

    def add(self, files: DataFrame) -> bool:
        """Index the visit notes of landed message files (``source, content``); true if any file was new.

        Files already in the index, by source, are left out before anything of them is parsed.
        Earlier loads aren't read except for their lists of files.
        """
        version, state = self._state()
        new = files.select("source", "content").join(self._read(state["loads"], "files", "source string"), "source", "left_anti")
        if new.isEmpty():
            return False
        name = f"load-{uuid.uuid4().hex}"
        segments = structure.named_segments(structure.split_messages(new), ("OBX",))
        visits = self._write(name, "visits", tables.visit_reasons(segments).withColumn("part", self._bucket(F.col("source"))))
        terms = visits.select(*VISIT, note_terms(F.col("reason_for_visit")).alias("terms"))
        self._write(name, "postings", terms.select(*VISIT, F.size("terms").alias("n_terms"), F.posexplode("terms").alias("place", "term"))
                    .groupBy(*VISIT, "n_terms", "term").agg(F.array_sort(F.collect_list(F.col("place") + 1)).alias("positions"))
                    .withColumn("bucket", self._bucket(F.col("term"))))
        new.select("source").distinct().write.parquet(f"{self.root}/{name}/files")
        self._commit(version, state["loads"] + [{"name": name, "size": 0}])
        self._merge()
        return True

    def _merge(self) -> None:
        version, state = self._state()
        size = max(load["size"] for load in state["loads"])
        for size in range(size + 1):
            alike = [load for load in state["loads"] if load["size"] == size]
            if len(alike) >= MERGED:
                name = f"load-{uuid.uuid4().hex}"
                self._write(name, "postings", self._read(alike, "postings", POSTINGS))
                self._write(name, "visits", self._read(alike, "visits", VISITS))
                self._read(alike, "files", "source string").write.parquet(f"{self.root}/{name}/files")
                loads = [load for load in state["loads"] if load not in alike] + [{"name": name, "size": size + 1}]
                self._commit(version, loads)
                return self._merge()

    def read(self) -> DataFrame:
        """One row per visit and distinct word: its places from 1, and the length of the note in words."""
        return self._read(self._state()[1]["loads"], "postings", POSTINGS).select(POSTING_COLUMNS)

    def search(self, query: str) -> DataFrame:
        """The visits whose notes hold every word of ``query``, in any order; an empty query finds nothing."""
        loads = self._state()[1]["loads"]
        words = sorted(set(query_terms(query)))
        held = (self._read(loads, "postings", POSTINGS)
                .where(F.col("bucket").isin([self._bucket(F.lit(w)) for w in words]) & F.col("term").isin(words)) if words
                else self.spark.createDataFrame([], POSTINGS))
        found = held.groupBy(*VISIT).agg(F.count("*").alias("n_words")).where(F.col("n_words") == len(words))
        # the part lets Spark skip the folders of visits without any hit
        found = found.select(*VISIT, self._bucket(F.col("source")).alias("part"))
        return self._read(loads, "visits", VISITS).join(found, ["part", *VISIT], "left_semi").drop("part")
