"""Messages of very large files, each read by several tasks.

Spark cuts a large file into blocks at line ends.  Each task joins the lines of its block into
messages.  Only what stands at the borders, at most two pieces a block, is shuffled and joined
across blocks; whole messages stay where they were read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinstream.operators.structure import LEAST_MESSAGE_LENGTH, strip_padding
from clinstream.session import new_run_dir

#: A run of lines within one block.  ``no`` counts the block's messages; 0 is what belongs to an earlier block.
PIECE = "source string, block long, no int, last boolean, message string"


def split_file_lines(lines: DataFrame) -> DataFrame:
    """``source, message_no, message`` as :func:`structure.split_messages` gives them, from lines in file order.

    ``lines`` come from :func:`clinstream.sources.files.scan_file_lines`.  No task holds more than a block
    and the message that ends in it.
    """
    spark, path = lines.sparkSession, new_run_dir(lines.sparkSession, "message-pieces")
    trimmed = lines.select("source", "block", strip_padding(F.col("line")).alias("line")).where("line <> ''")
    trimmed.mapInPandas(_pieces, PIECE).write.parquet(path)
    pieces = spark.read.schema(PIECE).parquet(path)

    at_border = F.col("last") | (F.col("no") == 0)
    begun = F.count(F.when(F.col("no") > 0, 1)).over(Window.partitionBy("source").orderBy("block", "no"))
    joined = (pieces.where(at_border).withColumn("begun", begun).groupBy("source", "begun")
              .agg(F.min(F.struct("block", "no")).alias("at"), F.array_sort(F.collect_list(F.struct("block", "no", "message"))).alias("parts"))
              .select("source", "at.block", "at.no", F.array_join(F.col("parts.message"), "\r").alias("message")))
    messages = (pieces.where(~at_border).select(*joined.columns).union(joined)
                .where(F.length("message") >= LEAST_MESSAGE_LENGTH))

    # Lines before a file's first header are its first message, wherever they end.
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = (messages.groupBy("source", "block").agg(F.count(F.when(F.col("no") > 0, 1)).alias("n"), F.count(F.when(F.col("no") == 0, 1)).alias("headless"))
              .select("source", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.sum("headless").over(Window.partitionBy("source"))).alias("before")))
    number = F.when(F.col("no") == 0, 1).otherwise(F.col("before") + F.col("no"))
    return messages.join(counts, ["source", "block"]).select("source", number.cast("int").alias("message_no"), "message")


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the lines of each block into pieces; a piece begins at a block and at every MSH line."""
    place, no, held = None, 0, []
    columns = [c.split()[0] for c in PIECE.split(", ")]
    for batch in batches:
        done = []
        for source, block, line in zip(batch["source"], batch["block"], batch["line"]):
            begins = line.startswith("MSH")
            if held and (begins or place != (source, block)):
                message = "\r".join(held)
                last = place != (source, block)
                done.append((*place, no, last, message))
                held = []
                # Too short to be a message, so it takes no number.
                no -= not last and no > 0 and len(message) < LEAST_MESSAGE_LENGTH
            if place != (source, block):
                place, no = (source, block), 0
            no += begins
            held.append(line)
        yield pd.DataFrame(done, columns=columns)
    if held:
        yield pd.DataFrame([(*place, no, True, "\r".join(held))], columns=columns)
