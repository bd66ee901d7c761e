"""Packed pieces give every document's token ids back."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from clinstream.llm.packing import pack_documents, plan_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(documents):
    texts = [None, "", "  ", "Hello, World! it's 42 é", "<|endoftext|> x", "same", "same", " ".join(f"w{i}" for i in range(400)), "x" * 5000]
    texts += [" ".join(["word"] * n) for n in range(1, 70)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (5, "same")]
    packed = pack_documents(documents(rows), TOKENIZER, capacity=64, remembered_words=50).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        ids = np.array(r.ids, "<u4")
        assert r.length == len(ids) and r.ids_crc32 == zlib.crc32(ids.tobytes()) and r.start == 64 * r.piece
    for i, text in enumerate(texts):
        if i != 5:
            ids = [x for r in sorted(pieces[i], key=lambda r: r.piece) for x in r.ids]
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert len(pieces[5]) == 2 and len(pieces[None]) == 1
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in packed) / 64 + 1
    assert pack_documents(documents([]), TOKENIZER).collect() == []


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(2)
    for size in (3, 40, 5000):
        counts = np.bincount(np.minimum(rng.geometric(0.01, size), 500), minlength=501)
        used, total = np.zeros(501, int), 0
        for pattern, times in plan_sequences(counts, 500):
            assert sum(pattern) <= 500
            np.add.at(used, list(pattern), times)
            total += times
        assert (used == counts).all() and total <= 1.02 * (counts @ np.arange(501)) / 500 + 1
