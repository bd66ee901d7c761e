"""Conversations as training text, with a loss flag on every segment.

A template says how each role's turns are marked, whether a model learns them and which
turn each role may follow.  The last point makes the template a finite-state machine: its
state is the role of the last turn, so one look at the turn before decides each step.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: State before the first turn.
START = "start"


@dataclass(frozen=True)
class Turns:
    """How the turns of one role look: marks, whether their text is learned, and the states that may come before."""
    opening: str
    closing: str
    learned: bool
    follows: tuple[str, ...]


@dataclass(frozen=True)
class ChatTemplate:
    """Turns by role.  A role that isn't listed is written out between ``other`` marks and is always out of order."""
    roles: dict[str, Turns]
    other: tuple[str, str, str] = ("<<ROLE>>", "<<TEXT>>", "<</ROLE>>")
    controls: list[str] = field(init=False)

    def __post_init__(self) -> None:
        marks = [m for t in self.roles.values() for m in (t.opening, t.closing)] + list(self.other)
        for mark in marks:
            ends = [mark[i:] for i in range(1, len(mark))]
            if len(mark) < 2 or "\\" in mark or any(m.startswith(e) or m in e for m in marks for e in ends):
                raise ValueError(f"marks must be distinct, two characters at least, free of backslashes and may not overlap: {mark!r}")
        object.__setattr__(self, "controls", sorted(set(marks)))

    def _inside(self, backslash: str) -> str:
        """Pattern of the place behind the first character of a control string, however often escaped already."""
        quote = lambda s: re.sub(r"([^\w<>/])", r"\\\1", s)
        return "|".join(rf"(?<={quote(c[0])}){backslash}(?=\\*{quote(c[1:])})" for c in self.controls)

    def escape(self, text: Column) -> Column:
        """Put a backslash into each control string of a text, and one more where there are some."""
        return F.regexp_replace(text, self._inside(""), r"\\")

    def unescape(self, text: str) -> str:
        """The text that ``escape`` was given."""
        return re.sub(self._inside(r"\\"), "", text)

    def turns(self, text: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn in a formatted text."""
        named = [f"{re.escape(t.opening)}(.*?){re.escape(t.closing)}" for t in self.roles.values()]
        other = "(.*?)".join(map(re.escape, self.other))
        end = 0
        for found in re.finditer("|".join([*named, other]), text, re.DOTALL):
            if found.start() != end:
                raise ValueError("text outside of turns")
            end = found.end()
            if found.lastindex <= len(named):
                yield list(self.roles)[found.lastindex - 1], self.unescape(found[found.lastindex])
            else:
                yield self.unescape(found[found.lastindex - 1]), self.unescape(found[found.lastindex])
        if end != len(text):
            raise ValueError("text outside of turns")


INSTRUCTIONS = ChatTemplate({
    "system": Turns("<<SYS>>", "<</SYS>>", learned=False, follows=(START,)),
    "user": Turns("[INST]", "[/INST]", learned=False, follows=(START, "system", "assistant")),
    "assistant": Turns("<s>", "</s>", learned=True, follows=("user",)),
})


def format_turns(conversations: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Every turn of every conversation as segments of training text.

    Reads ``conv_id, turn, role, text``; other columns are ignored.  Returns one row per input row:
    ``conv_id``, ``place`` (from 0), ``in_order`` (false where the template doesn't allow the role after the
    turn before) and ``segments``, an array of ``text`` and ``learned``.  A conversation's text is that of all its
    segments by place.  Turns out of order are formatted too, so that callers decide what to leave out.

    Rows are ordered by turn, those without one last; ties by role and text.  Null roles and texts count as
    empty, and rows with a null ``conv_id`` as one conversation.  An empty table gives an empty table.
    The result is partitioned by conversation and sorted by place.
    """
    one = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    ordered = (conversations.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
               .withColumns({"place": F.row_number().over(one).cast("long") - 1, "state": F.lag("role").over(one)}))
    segment = lambda text, learned=False: F.struct(text.alias("text"), F.lit(learned).alias("learned"))
    text, role = template.escape(F.col("text")), F.col("role")
    opening, middle, closing = map(F.lit, template.other)
    otherwise = F.array(segment(opening), segment(template.escape(role)), segment(middle), segment(text), segment(closing))
    segments = reduce(lambda rest, item: F.when(
        role == item[0], F.array(segment(F.lit(item[1].opening)), segment(text, item[1].learned), segment(F.lit(item[1].closing)))).otherwise(rest),
        template.roles.items(), otherwise)
    steps = [(state, name) for name, turns in template.roles.items() for state in turns.follows]
    allowed = reduce(lambda a, b: a | b, [(role == name) & (F.col("state").isNull() if state == START else F.col("state").eqNullSafe(state))
                                          for state, name in steps])
    return ordered.select("conv_id", "place", allowed.alias("in_order"), segments.alias("segments"))
