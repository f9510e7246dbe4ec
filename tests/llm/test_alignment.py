"""Alignment of two tokenizers against a token-by-token version."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import alignment
from ledgerline.llm.bpe import byte_characters


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


#: Made-up texts with odd white space, signs of several bytes, and strings that look like special tokens.
TEXTS = [
    None, "", " ", "a", "Hello world", "Hello  wide\n\tworld ", " leading", "日本語 and 😀😀 emoji", "a▁b has a joker", "▁",
    "<|endoftext|> <s>x</s> <0x41>", "unbelievable antidisestablishmentarianism", "naïve café " * 40, "x" * 300, "Hello world", "\0 zero",
]


def expected(files):
    byte_of = {c: b for b, c in byte_characters().items()}
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    found, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        a = [(t, len(bytes(map(byte_of.get, s)))) for t, s in zip(a.ids, a.tokens)] if text else []
        b = []
        for t in second.encode(text) if text else []:
            piece = second.id_to_piece(t)
            b.append((t, bytes([int(piece[3:5], 16)]) if second.is_byte(t) else piece.replace("▁", " ").encode()))
        if b"".join(x for _, x in b) != (" " + (text or "")).encode():
            a, b = [], []
        groups, links, ends = [], [], [0, 0]
        rest_a, rest_b = list(a), [(t, len(x)) for t, x in b]
        while rest_a:
            group = [[], []]
            while not group[0] or ends[0] != ends[1]:
                side = int(ends[1] < ends[0]) if group[0] else 0
                token, size = (rest_a, rest_b)[side].pop(0)
                group[side].append(token)
                ends[side] += size
            groups.append("|".join(",".join(map(str, g)) for g in group))
            links.append((group[0][-1], group[1][-1]))
        counts.update(links)
        found[i] = (len(a), len(b), ";".join(groups), links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {i: (na, nb, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for i, (na, nb, groups, links) in found.items()}


def test_alignment_equals_the_token_by_token_version(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in alignment.align(docs, *files).collect()}
    assert found == expected(files)
    assert found[8] == found[9] == (0, 0, 0, 0, 0, 0, "")  # the joker is read as a space
    assert alignment.align(docs.where("doc_id < 0"), *files).count() == 0


def test_repeated_ids_and_clashing_columns(spark, files):
    rows = [(1, "one text", 5), (1, "another text", 6), (None, "one text", 7)]
    docs = spark.createDataFrame(rows, "id long, text string, groups int")
    found = alignment.align(docs, *files, id_col="id")
    assert sorted((r.id is None, r.n_a) for r in found.collect()) == [(False, 2), (False, 2), (True, 2)]


@pytest.mark.parametrize("steps", [1, 2, 7, 1000])
def test_merging_in_pieces_finds_all_common_ends(steps):
    rng = np.random.default_rng(steps)
    for _ in range(200):
        a, b = (np.flatnonzero(rng.random(60) < rng.random()) for _ in range(2))
        i, j = alignment.common_ends(a, b, steps)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()
        cuts = alignment.diagonal_cuts(a, b, steps)
        assert (np.diff(cuts[0]) + np.diff(cuts[1])).max(initial=0) <= steps + 1
