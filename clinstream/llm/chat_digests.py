"""Read formatted conversations back and digest what they say and what of it is learned."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstream.llm.chat_format import INSTRUCTIONS, ChatTemplate

_DIGESTS = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
            "loss_sha256": pa.string(), "formatted_chars": pa.int64(), "in_order": pa.bool_()}


def digest_conversations(formatted: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """One row per conversation of ``format_turns``, from its segments alone.

    ``turns_sha256`` covers role and text of each turn, each followed by a line feed.  ``loss_sha256`` and ``loss_chars``
    cover the learned text, without escapes.  ``in_order`` is true if all turns are.  Conversations stream through
    turn by turn, so that one of any length needs little memory.
    """
    texts = lambda segments: F.array_join(F.transform(segments, lambda s: s["text"]), "")
    rows = formatted.select("conv_id", "place", "in_order", texts(F.col("segments")).alias("text"),
                            texts(F.filter("segments", lambda s: s["learned"])).alias("learned"))
    return rows.mapInArrow(_digester(template), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                                "loss_sha256 string, formatted_chars long, in_order boolean")


def _digester(template: ChatTemplate) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current = [], None
        for batch in batches:
            for conv_id, place, in_order, text, learned in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    done += [current] if current else []
                    current = {"conv_id": conv_id, "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                               "loss_sha256": hashlib.sha256(), "formatted_chars": 0, "in_order": True}
                if not current or (current["conv_id"], current["n_turns"]) != (conv_id, place):
                    raise ValueError("turns must come by conversation and place")
                for role, said in template.turns(text):
                    current["n_turns"] += 1
                    current["turns_sha256"].update(f"{role}\n{said}\n".encode())
                learned = template.unescape(learned)
                current["loss_chars"] += len(learned)
                current["loss_sha256"].update(learned.encode())
                current["formatted_chars"] += len(text)
                current["in_order"] &= in_order
            yield rows(done)
            done = []
        yield rows([current] if current else [])

    def rows(done: list[dict]) -> pa.RecordBatch:
        plain = [{k: v.hexdigest() if k.endswith("sha256") else v for k, v in row.items()} for row in done]
        return pa.RecordBatch.from_pylist(plain, schema=pa.schema(_DIGESTS))
    return run
