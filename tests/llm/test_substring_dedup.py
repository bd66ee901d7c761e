"""Repeated passages leave all texts but one; other texts stay as they are."""

import random

import numpy as np

from clinstream.llm.substring_dedup import remove_repeats, windows


def test_passage_stays_in_one_document(documents):
    rng = random.Random(6)
    text = lambda n: " ".join(f"{rng.choice('abcdef')}{rng.randrange(9999)}" for _ in range(n))
    passages = [text(60) for _ in range(5)]
    rows = [(i, f"{text(rng.randint(3, 50))}\n\n{passages[i % 5]}  {text(rng.randint(0, 50))}") for i in range(40)]
    clean = [(100 + i, text(80) + " of the same old story " + text(5)) for i in range(20)]
    odd = [(200, None), (201, ""), (202, " \n "), (203, "É " * 5), (None, text(40)), (300, rows[0][1]), (300, rows[0][1])]
    docs = documents(rows + clean + odd).selectExpr("*", "'x' as doc", "3 as at")
    found = {}
    for r in remove_repeats(docs).collect():
        assert r.doc == "x" and r.at == 3
        found[r.doc_id] = r
    for i, t in clean + odd[:5]:
        assert (found[i].text, found[i].removed_words) == (t, 0)
    for i, t in rows:
        if i < 5:
            assert found[i].text == t
        else:
            assert 40 <= found[i].removed_words <= 60
            own = [w for w in t.split() if w not in passages[i % 5].split()]
            assert [w for w in found[i].text.split() if w not in passages[i % 5].split()] == own
    assert found[300].text == ""


def test_repeats_within_a_text_and_long_texts(documents):
    passage = " ".join(f"p{i}" for i in range(50))
    long = " ".join(f"w{i}" for i in range(200_000))
    found = {r.doc_id: r for r in remove_repeats(documents([(1, f"{passage} and {passage}"), (2, long), (3, "x" * 2_000_000)])).collect()}
    assert found[1].removed_words >= 35 and found[1].text.startswith(passage)
    assert found[2].text == long and found[3].removed_words == 0
    assert remove_repeats(documents([])).collect() == []


def test_passages_of_just_over_fifty_words_are_found(documents):
    rng = random.Random(7)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    passages = [text(51) for _ in range(400)]
    rows = [(copy * 1000 + i, f"{text(30)} {p} {text(30)}") for copy in range(2) for i, p in enumerate(passages)]
    found = remove_repeats(documents(rows)).where("removed_words > 0").collect()
    assert len(found) >= 0.99 * len(passages) and all(r.doc_id >= 1000 for r in found)


def test_common_phrases_in_a_row_are_no_passage(documents):
    """Texts made up of few words share nearly all short phrases, but no passage."""
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice("abcdefgh") for _ in range(400))) for i in range(300)]
    found = {r.doc_id: (r.text, r.removed_words) for r in remove_repeats(documents(rows)).collect()}
    assert found == {i: (t, 0) for i, t in rows}


def test_one_of_the_documents_without_an_id_keeps_the_passage(documents):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    passage = text(300)
    found = remove_repeats(documents([(None, f"{text(20)} {passage} {text(20)}") for _ in range(12)]).repartition(6)).collect()
    assert sorted(r.removed_words > 0 for r in found) == [False] + [True] * 11 and sum(passage in r.text for r in found) == 1


def test_windows_cover_every_word():
    rng = np.random.default_rng(5)
    for size in [25, 26, 60, 500] * 100:
        words = rng.choice(rng.integers(0, 2**63, rng.integers(1, 9), dtype=np.uint64), size)  # few words make long chunks
        starts, stops = windows(words, 25)
        assert starts[0] == 0 and stops[-1] == size and (stops - starts >= 25).all() and (starts[1:] <= stops[:-1]).all()
