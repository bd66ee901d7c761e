"""The audit of sources equals a plain count of all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clinstream.llm import source_audit
from clinstream.llm.source_audit import audit_sources


def plain_audit(rows, min_documents, top_terms):
    uses, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang].add(source)
        uses[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        share = {}
        for name in [*sources, None]:
            count = {t: sum(uses[lang, s][t] for s in sources) if name is None else uses[lang, name][t] for t in kept}
            total = sum(count.values())
            share[name] = {t: 1 + 10**9 * (n + 5) // (total + 5 * len(kept)) for t, n in count.items()}
        for source in sources:
            pairs = [(-sum(abs(share[source][t] - share[o][t]) for t in kept), o.encode(), "pair") for o in sources - {source}]
            ahead = [(share[None][t] - share[source][t], t.encode(), "term") for t in kept if uses[lang, source][t] and share[source][t] > share[None][t]]
            for ranked in (sorted(pairs), sorted(ahead)[:top_terms]):
                found |= {(lang, source, part, item.decode(), -value, i) for i, (value, item, part) in enumerate(ranked, 1)}
    return found


def rows_of(n, rng):
    words = ["The", "the", "été", "ÉTÉ", "x1y", "a-b", "naïve", "don't", "\x1cz", "漢字"] + [f"w{c}{d}" for c in "abcdefghij" for d in "klmnop"]
    rows = [(" ".join(rng.choice(words) for _ in range(rng.randint(0, 40))), rng.choice(["en", "de", None]),
             "big" if rng.random() < 0.4 else rng.choice(["a", "b", "C", "é", None])) for _ in range(n)]
    return rows + [(None, "en", "a"), ("", "en", "empty"), ("12 !?", "nn", "only"), (None, "nn", "none"), ("x " * 300_000, "en", "a")] + rows[:20]


@pytest.mark.parametrize("bits, sources", [(64, 256), (5, 256), (64, 2)])
def test_equals_a_plain_count(documents, monkeypatch, bits, sources):
    """With 5 bits nearly every digest stands for several terms; with tiles of 2 sources pairs span tiles."""
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", sources)
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 16)
    monkeypatch.setattr(source_audit, "HELD_COUNTS", 100)
    monkeypatch.setattr(source_audit, "SPLIT_BYTES", 1000)
    rows = rows_of(400, random.Random(5))
    docs = documents([(i, *row) for i, row in enumerate(rows)])
    docs = docs.withColumns({name: F.lit("other") for name in ("term", "digest", "rank", "number")})
    found = audit_sources(docs, min_documents=12, top_terms=7, digest_bits=bits).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_audit(rows, 12, 7)


def test_shares_are_exact_beyond_64_bits(spark):
    rows = spark.createDataFrame([(10**17, 3 * 10**17, 7)], "uses long, total long, n_terms long")
    share = rows.select(source_audit._share(F.col("uses"), "total", 5, 10**9)).first()[0]
    assert share == 1 + 10**9 * (10**17 + 5) // (3 * 10**17 + 35)


def test_empty_table(documents):
    assert audit_sources(documents([])).collect() == []
