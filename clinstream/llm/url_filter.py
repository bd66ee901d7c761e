"""Allow and block lists for URLs, as column expressions.

A rule is the start of a URL without its scheme: ``org/`` fits every host under
``org``, ``example.org/es/`` a part of one site and its subdomains, and ``casino-``
every host with a label that starts so.  ``*`` stands for any characters.

Most rules have nothing to do with most URLs.  So each rule is filed under its rarest
literal token, and only rules filed under a token of the URL run their regular expression.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_TOKEN = "[^0-9A-Za-z]+"


class Rule(NamedTuple):
    verdict: str
    text: str


#: Kinds of hosts that a text corpus has no use for.
UNWANTED_HOSTS = [Rule("block", text) for text in (
    "adult-", "ads-", "casino-", "cheap-pills.", "free-bets.", "poker-", "porn", "spam-", "tracker-", "warez.", "xxx")]


def host_of(url: str = "url") -> Column:
    """The part between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: str = "url") -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], patterns: list[Rule] = UNWANTED_HOSTS,
               url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to every row.

    The longest of ``rules`` that fits decides (of equally long ones, the last by code
    point).  Where none fits, the longest fitting one of ``patterns`` decides, and else
    ``default``.  ``rule`` and ``pattern`` name the rule that fits, or are null.  A URL
    that is null or has no ``://`` has an empty host and path, fits no rule and gets
    ``default``.  Columns of these five names are replaced; every other column and row stays.

    The lists are configuration: they travel with the plan and should stay below some
    thousand rules.  One pass over the URLs counts the rules' tokens; judging needs no shuffle.
    """
    tokens = {t for rule in [*rules, *patterns] for t in literal_tokens(rule.text)}
    counts = _token_counts(pages, url, tokens)
    judged = (pages.withColumns({"host": host_of(url), "path": path_of(url)})
              .withColumns({"rule": _best_rule(rules, counts), "pattern": _best_rule(patterns, counts)}))
    return judged.withColumns({
        "verdict": F.coalesce(F.col("rule.verdict"), F.col("pattern.verdict"), F.lit(default)),
        "rule": F.col("rule.text"), "pattern": F.col("pattern.text")})


def literal_tokens(text: str) -> list[str]:
    """Tokens that every URL which fits the rule holds as whole tokens."""
    parts = re.split("([^0-9A-Za-z]+)", text)
    words, gaps = parts[::2], ["", *parts[1::2], "*"]
    return [w for k, w in enumerate(words) if w and not gaps[k].endswith("*") and not gaps[k + 1].startswith("*")]


def _expression(text: str) -> str:
    """A regular expression for host and path: the rule starts at a host label."""
    literal = re.sub(r"([^0-9A-Za-z*])", r"\\\1", text).replace("*", ".*")
    return r"(?s)^(?:[^/]*\.)?" + literal


def _token_counts(pages: DataFrame, url: str, tokens: set[str]) -> dict[str, int]:
    """How many URLs hold each of the rules' tokens."""
    wanted = F.array(*[F.lit(t) for t in sorted(tokens)]) if tokens else F.lit(None).cast("array<string>")
    found = F.array_intersect(F.split(F.concat(host_of(url), path_of(url)), _NO_TOKEN), wanted)
    rows = pages.select(F.explode(found).alias("token")).groupBy("token").count().collect()
    return {r["token"]: r["count"] for r in rows}


def _best_rule(rules: list[Rule], counts: dict[str, int]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of text and verdict."""
    index: dict[str, list[dict]] = {}
    for verdict, text in rules:
        rarest = min(literal_tokens(text), key=lambda t: (counts.get(t, 0), t), default="")
        entry = {"size": len(text), "text": text, "verdict": verdict, "regex": _expression(text)}
        index.setdefault(rarest, []).append(entry)
    filed = F.from_json(F.lit(json.dumps(index)),
                        "map<string, array<struct<size: int, text: string, verdict: string, regex: string>>>")
    address = F.concat("host", "path")
    # Rules without a whole token are filed under the empty one, which every URL has.
    tokens = F.array_distinct(F.concat(F.array(F.lit("")), F.split(address, _NO_TOKEN)))
    candidates = F.flatten(F.filter(F.transform(tokens, lambda t: F.try_element_at(filed, t)), lambda x: x.isNotNull()))
    return F.array_max(F.filter(candidates, lambda rule: F.regexp_like(address, rule["regex"])))
