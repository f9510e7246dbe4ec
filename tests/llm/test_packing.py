"""Packing of documents into sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_like_whole_texts(path):
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    encoder, rng = packing.text_encoder(path), random.Random(2)
    parts = ["a", "B", "É", "é", "İ", "Σ", "ß", "'s", "'S", "1", "23", "　", "\xa0", "\x1c", "\t", "\n", " ", "  ", "日本", "é", "Å",
             "<|endoftext|>", "...", "x'", "word.", "ﬁ"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_fullest_sequence_and_closes_the_fullest_first():
    packer = packing.BestFit(10, most_open=2)
    assert packer.place(6) == (0, 0)
    assert packer.place(7) == (1, 0)
    assert packer.place(8) == (2, 0)  # closes the sequence with 7, which has less room than the one with 6
    assert packer.place(3) == (0, 6)
    assert packer.place(2) == (2, 8)
    assert packer.place(10) == (3, 0)
    assert packer.place(1) == (0, 9)


def test_packing_keeps_every_id_and_leaves_little_room(spark, path):
    rng = random.Random(7)
    words = ["lorem", "ipsum", "Dolor", "sit.", "été", "42"]
    # Made-up documents: odd ones first, then many of all lengths, with repeated rows and ids.
    texts = [None, "", " \n", "x" * 5000, " ".join(words * 900)] + [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(400)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1), (7, "another text", 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(4)
    packed = packing.pack(packing.token_pieces(docs, path, end_id=1, capacity=100), capacity=100).collect()

    library = Tokenizer.from_file(path)
    expected = sorted(library.encode(t or "", add_special_tokens=False).ids + [1] for _, t, _ in rows)
    documents, sequences = {}, {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length and r.start == 100 * r.piece
        if r.doc_id != 7:
            documents.setdefault(r.doc_id, []).append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
    whole = [sum((ids for _, ids in sorted(pieces)), []) for pieces in documents.values()]
    whole += [np.frombuffer(r.ids, "<u4").tolist() for r in packed if r.doc_id == 7]
    assert sorted(whole) == expected
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 100
    assert len(sequences) <= 1.05 * sum(map(len, expected)) / 100 + 1
    nothing = packing.token_pieces(docs.where(F.lit(False)), path, end_id=1)
    assert packing.pack(nothing).count() == 0
