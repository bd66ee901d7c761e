"""Near-duplicate components against all pairs compared one by one."""

import random

from clinstream.llm import jaccard_join
from clinstream.llm.jaccard_join import near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = [w for w in (text or "").translate(LOWER).replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((doc_id, len(s), least[find(i)]) for i, ((doc_id, _), s) in enumerate(zip(rows, sets)))


def invented_rows():
    """Made-up texts: copies edited in 0 to 8 places, a shared passage, short and empty texts."""
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(4000))
    passage = [word() for _ in range(40)]
    rows = []
    for family in range(6):
        base = [word() for _ in range(rng.choice([9, 30, 90, 150]))]
        for _ in range(40 if family == 0 else 12):
            text = list(base)
            for _ in range(rng.randrange(9)):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text))
    for _ in range(40):
        rows.append(" ".join([word() for _ in range(rng.randrange(5, 60))] + passage))
    rows += [None, "", " \n\t", "One", "one", "two words", "Two\nWORDS", "a b c d e", "a b c d e f", "É é", "é é",
             "w1 w2 w3 w4 w5 w6 w7 w8", "w1 w2 w3 w4 w5 w6 w7 w8 w9", rows[0], rows[0].upper()]
    return [(1000 - i, text) for i, text in enumerate(rows)]


def test_equals_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_SIZE", 4)
    rows = invented_rows()
    found = sorted(tuple(r) for r in near_duplicates(documents(rows)).collect())
    assert found == brute_force(rows)


def test_odd_tables(spark, documents):
    assert near_duplicates(documents([])).collect() == []
    rows = documents([(None, "a b c d e f g"), (7, "a b c d e f g"), (None, None), (7, "a b c d e f g")])
    rows = rows.selectExpr("*", "1 as node", "'x' as id", "2 as n")
    found = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(rows).collect()), key=str)
    assert found == [(7, 3, 7), (7, 3, 7), (None, 0, None), (None, 3, 7)]


def test_long_text(documents):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = documents([(1, long), (2, long + " end"), (3, "w" * 3_000_000)])
    assert sorted(tuple(r) for r in near_duplicates(rows).collect()) == [(1, 299_996, 1), (2, 299_997, 1), (3, 1, 3)]
