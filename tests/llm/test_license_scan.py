"""License notices against a word-by-word count."""

import re

import pytest

from clinstream.llm.license_scan import NOTICES, detections, scan_licenses, signatures
from clinstream.llm.license_texts import SENTENCES

TEXTS = ["All Rights Reserved.", "Licensed under CC BY-NC 4.0.", "all  rights\nreserved, all rights reserved!", "small rights reserved",
         "This work is licensed under the GNU General Public License, version 3.", "GNU Lesser General Public License", "cc_by", "ccé by",
         "cc 0 by", None, "", "...", "É all rights reserved", "x " * 200_000 + "cc by", "released under the MIT license", "permit licenses"]


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in NOTICES.items() for i in range(len(words))
              if words[i] == phrase.split()[0] and words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def test_places_equal_word_by_word_count(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id int, text string, n_words int")
    for row in scan_licenses(docs).collect():
        assert (row.n_words, list(zip(row.notice_starts, row.notice_labels))) == brute_force(TEXTS[row.doc_id]), TEXTS[row.doc_id]
        assert 0 <= row.license_score <= 1
    assert scan_licenses(docs.limit(0)).collect() == []


def test_longer_names_win():
    assert len(signatures()) > 300
    labels = lambda text: [d[2] for d in detections(text)]
    assert labels(b"licensed under the gnu lesser general public license") == ["lgpl"]
    assert labels(b"licensed under cc by-nc 4.0") == ["cc-by-nc"]
    assert labels(b"mit license. apache license, version 2.0") == ["mit", "apache-2.0"]
    assert labels(b"permit licenses") == []


AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

{AS_IS}"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE."""
BSD_2 = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """ * 3. Neither the name of the copyright holder nor the names of its
 *    contributors may be used to endorse or promote products derived from
 *    this software without specific prior written permission.
"""
BSD_END = """ *
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
 * AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
ZLIB = """This software is provided 'as-is', without any express or implied warranty.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""


@pytest.mark.parametrize("text, label", [(MIT, "mit"), (ISC, "isc"), (BSD_2 + BSD_END, "bsd-2"), (BSD_3 + BSD_END, "bsd-3"), (ZLIB, "zlib")])
def test_license_texts_without_a_title(text, label):
    assert {d[2] for d in detections(text.lower().encode())} == {label}
    # The copyright line is made up for the test.
    noticed = f"Copyright (c) 2020 A. Writer. All rights reserved.\n\n{text}\n\nint main() {{}}"
    assert {d[2] for d in detections(noticed.lower().encode())} == {label, "reserved"}


def test_each_sentence_is_found_by_its_own_rule():
    for label, _, keyword, text in SENTENCES:
        found = re.sub(r"\.\.\.\d+", "and so on", text)
        assert {d[2] for d in detections(f"so {found}, etc.".encode())} == {label}, text
        assert keyword in text.split()


NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the
Free Software Foundation, either version 3 of the License, or (at your option) any later version. You should have received a copy of the
{0} along with this program."""


@pytest.mark.parametrize("name, labels", [("GNU General Public License", ["gpl-3.0", "gpl"]), ("GNU Lesser General Public License", ["lgpl", "lgpl"]),
                                          ("GNU Affero General Public License", ["agpl", "agpl"])])
def test_file_notices(name, labels):
    assert [d[2] for d in detections(NOTICE.format(name).lower().encode())] == labels
