"""License notices in texts, found by an ordered list of signature rules.

Every rule is a phrase with a keyword: a sentence of a license's own text, or a way to name the license.  The keyword is looked for first, and only
rules whose keyword occurs run their regular expression.  Detections are then settled
in order of priority: one that lies inside an accepted detection is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinstream.llm.license_texts import SENTENCES
from clinstream.llm.storage import for_python, own_name

#: Phrases whose every place counts, and their labels.
NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: License labels and the names they go by; "|" parts other names.
LICENSES = {
    "afl": "academic free license", "agpl": "gnu affero general public license|affero general public license|agpl|agplv3",
    "apache-1.1": "apache software license version 1 1|apache license 1 1",
    "apache-2.0": "apache license version 2 0|apache license 2 0|apache 2 0|apache software license 2 0",
    "artistic": "artistic license|artistic license 2 0|perl artistic license", "beerware": "beer ware license|beerware license",
    "boost": "boost software license|boost software license version 1 0", "bsd": "bsd license|berkeley software distribution license",
    "bsd-2": "bsd 2 clause license|simplified bsd license|2 clause bsd license|freebsd license",
    "bsd-3": "bsd 3 clause license|new bsd license|modified bsd license|3 clause bsd license",
    "cc-by-nc": "creative commons attribution noncommercial|creative commons attribution non commercial|cc by nc",
    "cc-by-nc-nd": "creative commons attribution noncommercial noderivatives|cc by nc nd",
    "cc-by-nc-sa": "creative commons attribution noncommercial sharealike|cc by nc sa",
    "cc-by-nd": "creative commons attribution noderivatives|creative commons attribution no derivatives|cc by nd",
    "cc-by-sa": "creative commons attribution sharealike|creative commons attribution share alike|cc by sa",
    "cc-by": "creative commons attribution|cc by", "cc0": "creative commons zero|cc0 1 0 universal|cc0 public domain dedication",
    "cddl": "common development and distribution license|cddl", "cecill": "cecill license|cecill free software license",
    "confidential": "proprietary and confidential|confidential and proprietary",
    "epl": "eclipse public license|eclipse public license version 2 0", "eupl": "european union public licence|eupl",
    "gfdl": "gnu free documentation license|free documentation license|gfdl",
    "gpl": "gnu general public license|general public license|gnu gpl",
    "gpl-2.0": "gnu general public license version 2|general public license version 2|gplv2|gpl 2 0",
    "gpl-3.0": "gnu general public license version 3|general public license version 3|gplv3|gpl 3 0",
    "isc": "isc license|internet systems consortium license",
    "lgpl": "gnu lesser general public license|lesser general public license|gnu library general public license|lgpl",
    "mit": "mit license|x11 license|expat license|mit x11 license", "mpl": "mozilla public license|mozilla public license version 2 0",
    "ms-pl": "microsoft public license", "ncsa": "university of illinois ncsa open source license|ncsa open source license",
    "odbl": "open database license|open data commons open database license|odbl", "odc-by": "open data commons attribution license",
    "ofl": "sil open font license|open font license", "openssl": "openssl license", "osl": "open software license",
    "pddl": "public domain dedication and license", "postgresql": "postgresql license", "psf": "python software foundation license",
    "public-domain": "dedicated to the public domain|released into the public domain|in the public domain",
    "reserved": "all rights reserved|no part of this publication may be reproduced", "unlicense": "the unlicense|unlicense org",
    "w3c": "w3c software notice and license", "wtfpl": "do what the fuck you want to public license|wtfpl",
    "zlib": "zlib license|zlib libpng license", "zpl": "zope public license",
}
#: How a notice names a license, with the confidence it earns.  "@" stands for the name.
FORMS = {"@": 0.5, "licensed under (?:the|a)? @": 0.95, "released under (?:the|a)? @": 0.95, "distributed under (?:the|a)? @": 0.95,
         "available under (?:the|a)? @": 0.9, "spdx license identifier @": 0.99, "terms of (?:the|a)? @": 0.9}

#: Words are runs of digits, a-z and anything beyond ASCII; the rest stands between words.
_IN_WORD, _GAP = rb"[0-9a-z\x80-\xff]", rb"[^0-9a-z\x80-\xff]+"
_WORD_BYTES = np.array([re.match(_IN_WORD, bytes([b])) is not None for b in range(256)])


class Signature(NamedTuple):
    label: str
    confidence: float
    keyword: bytes
    regex: re.Pattern


def _phrase(text: str) -> re.Pattern:
    """Words that stand one after the other; "(?:the|a)?" marks a word that may be missing, "...9" up to 9 bytes of any text."""
    parts = [rb"(?:(?:the|a)" + _GAP + rb")?" if w == "(?:the|a)?"
             else rb"(?s:.{0," + w[3:].encode() + rb"}?)(?<!" + _IN_WORD + rb")" if w.startswith("...")
             else w.encode() + _GAP for w in text.split()]
    return re.compile(rb"(?<!" + _IN_WORD + rb")" + b"".join(parts).removesuffix(_GAP) + rb"(?!" + _IN_WORD + rb")")


@lru_cache(maxsize=1)
def signatures() -> list[Signature]:
    """The rules in order of priority: license texts, then names of many words before short ones, full notices before bare names."""
    texts = [Signature(label, float(confidence), keyword.encode(), _phrase(text)) for label, confidence, keyword, text in SENTENCES]
    rules = [(len(name.split()), confidence, label, form.replace("@", name), max(name.split(), key=len).encode())
             for label, names in LICENSES.items() for name in names.split("|") for form, confidence in FORMS.items()]
    return texts + [Signature(label, confidence, keyword, _phrase(text))
            for _, confidence, label, text, keyword in sorted(rules, key=lambda r: (-r[0], -r[1], r[2], r[3]))]


def detections(data: bytes) -> list[tuple[int, int, str, float]]:
    """Accepted detections in lower-cased text: start and end byte, label and confidence."""
    present: dict[bytes, bool] = {}
    accepted: list[tuple[int, int, str, float]] = []
    for rule in signatures():
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in data
        if present[rule.keyword]:
            found = [(m.start(), m.end(), rule.label, rule.confidence) for m in rule.regex.finditer(data)]
            accepted += _outside(found, accepted)
    return sorted(accepted)


def _outside(found: list[tuple], accepted: list[tuple]) -> list[tuple]:
    """Those of ``found`` that lie inside no accepted detection."""
    if not found or not accepted:
        return found
    starts, ends = (np.array(x) for x in zip(*sorted((a[0], a[1]) for a in accepted)))
    reach = np.maximum.accumulate(ends)
    at = np.searchsorted(starts, [f[0] for f in found], side="right") - 1
    return [f for f, k in zip(found, at) if k < 0 or reach[k] < f[1]]


NOTICE_PATTERNS = {label: (phrase.split()[0].encode(), _phrase(phrase)) for phrase, label in NOTICES.items()}

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("notice_starts", T.ArrayType(T.LongType())), T.StructField("notice_labels", T.ArrayType(T.StringType())),
    T.StructField("licenses", T.ArrayType(T.StringType())), T.StructField("license_score", T.DoubleType())])


def _scan(text: str | None) -> tuple:
    data = (text or "").encode("utf-8", "replace").lower()
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = _WORD_BYTES[np.frombuffer(data, np.uint8)]
    starts = inside[1:] & ~inside[:-1]
    places = sorted((m.start(), label) for label, (keyword, regex) in NOTICE_PATTERNS.items() if keyword in data
                    for m in regex.finditer(data))
    at = np.searchsorted(np.flatnonzero(starts), [p[0] for p in places]) if places else []
    found = detections(data)
    doubt = float(np.prod([1 - confidence for *_, confidence in found])) if found else 1.0
    return int(starts.sum()), list(at), [p[1] for p in places], sorted({label for _, _, label, _ in found}), 1 - doubt


@F.pandas_udf(RESULT)
def _scan_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([_scan(t) for t in texts], columns=RESULT.names)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add what every whole text says about its license.

    ``n_words``; ``notice_starts`` and ``notice_labels``: the first word (from 0) and label of
    every place of a notice in ``NOTICES``, in order; ``licenses``: sorted labels of the accepted
    detections; ``license_score``: the confidence, from 0 to 1, that one of them is right.
    A null text counts as empty: no words, empty lists and a score of 0.  All rows and other
    columns stay; columns of these five names are replaced.
    """
    found = own_name(docs, "license_scan")
    return for_python(docs).withColumn(found, _scan_texts(F.col(text_col))).withColumns(
        {name: F.col(found)[name] for name in RESULT.names}).drop(found)
