"""Held-out accuracy on four invented languages, and texts without letters."""

import random

from clinstream.llm.language_id import fit_languages, identify_languages

#: Syllables of made-up languages; the pairs within a family share half of them.
SYLLABLES = {"de": "sch ung ein ber ver ich", "en": "the ing ou ber ver sh", "es": "ción os ado que la mi", "fr": "eau ou ment que la ré"}


def invented(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy(documents):
    rng = random.Random(1)
    rows = [(i, invented(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(4, 60)), lang) for i in range(400)]
    model = fit_languages(documents(rows[:250] + [(900, "12 34", "en"), (901, None, "fr"), (902, "ohne", None)]))
    extra = [(500, None), (501, ""), (502, "12 !? 34"), (503, invented(rng, "de", 300_000), "de")]
    found = {r.doc_id: r for r in identify_languages(documents(rows[250:] + extra), model).collect()}
    assert [(found[i].lang_pred, found[i].score) for i in (500, 501, 502)] == [("und", 0.0)] * 3
    assert found[503].lang_pred == "de" and all(0 <= r.score <= 1 for r in found.values())
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[250:]) >= 145


def test_few_or_no_labels(documents):
    docs = documents([(1, "hallo", "de"), (2, "welt", "de")])
    assert [r.lang_pred for r in identify_languages(docs, fit_languages(docs)).collect()] == ["de", "de"]
    assert [r.lang_pred for r in identify_languages(docs, fit_languages(docs.limit(0))).collect()] == ["und", "und"]
