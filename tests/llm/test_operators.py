"""Corpus operators against brute force, on small made-up documents with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import (
    bpe, domain_scores, exact_dedup, jaccard_join, language_id, mixing, passages, quality, storage, token_files, top_k,
)

SCHEMA = "doc_id long, text string, lang string, source string, kept boolean"


def made_up_rows() -> list[tuple]:
    """Random words (made up for the tests) with copies, near copies, nulls, blanks and a long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeè", k=rng.randint(2, 7))) for _ in range(400)]

    def text(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    base = text(120)
    near = [" ".join("X" if i in (7 * k, 9 * k) else w for i, w in enumerate(base.split())) for k in range(6)]
    texts = [None, "", " \n ", "one two", "One two", text(20_000), base, base, base, *near, "  ", "a  b \n\tc   ", *[text(80) for _ in range(20)]]
    texts += [text(30) + " " + base[:200] + " " + text(10) for _ in range(4)]
    return [(i, t, "xx" if i % 9 else None, [None, "a", "b", "c"][i % 4], True) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return storage.written(spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3), "test-docs")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_duplicates(docs, nothing):
    groups = {}
    for i, text, *_ in made_up_rows():
        groups.setdefault(text or "", []).append(i)
    found = by_id(exact_dedup.duplicate_groups(docs, keep="largest"))
    for ids in groups.values():
        assert all((found[i].keep_id, found[i].group_size, found[i].kept) == (max(ids), len(ids), i == max(ids)) for i in ids)
    kept = exact_dedup.drop_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values())
    assert kept.columns == docs.columns
    assert exact_dedup.duplicate_groups(nothing).count() == exact_dedup.drop_duplicates(nothing).count() == 0


def test_mix_comes_near_its_targets_and_reruns_agree(spark, nothing):
    rows = [(i, "w " * (i % 40 + 1), None, ["a", "b", None][min(i % 7, 2)], True) for i in range(3000)]
    corpus = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mix_sources(corpus)
    sources = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    total = sum(i % 40 + 1 for i in range(3000))
    assert sum(r.target for r in sources) == pytest.approx(total)
    assert all(abs(r.taken - r.target) <= 0.02 * r.target and r.most <= 3 for r in sources)
    again = by_id(mixing.mix_sources(corpus.repartition(5)))
    assert all(again[i].copies == r.copies for i, r in by_id(mix).items())
    assert mixing.take_mix(corpus).count() == mix.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(nothing).count() == 0


def shared_by_weight(sizes: dict, weights: dict, cap: float) -> dict:
    """All words by weight; what is above a source's cap is shared again until nothing is."""
    capped = {s: 0.0 for s in sizes if not weights.get(s)}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        free = {s: w for s, w in weights.items() if s in sizes and s not in capped}
        targets = capped | {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if targets[s] > cap * sizes[s] + 1e-9]
        if not over:
            return targets
        capped |= {s: cap * sizes[s] for s in over}


def test_targets_share_what_capped_sources_leave(spark):
    rng = random.Random(8)
    for case in range(4):
        # Some sources are far too small for their weight, one is without words, one without a weight.
        sizes = {s: rng.choice([1, 5, 40, 3000]) for s in "abcdefg"} | {None: 700, "h": 0, "i": 50_000}
        weights = {s: float(rng.randint(1, 9)) for s in sizes if s != "g"}
        rows = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, size long, rows long")
        found = mixing.source_targets(rows, spark.createDataFrame(list(weights.items()), "source string, weight double"))
        assert {r.source: r.target for r in found.collect()} == pytest.approx(shared_by_weight(sizes, weights, 3.0)), case


def test_mix_of_odd_rows(spark):
    rows = [(i, "w " * 10, None, "big", True) for i in range(400)] + [(1000 + i, "w " * (i % 5), None, "small", True) for i in range(50)]
    rows += [(2000, None, None, "small", True), (2001, "", None, None, True), (1003, "w " * 3, None, "small", True), (7, "w " * 10, None, "big", True)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes = Counter()
    for i, text, _, source, _ in rows:
        sizes[source] += len((text or "").split())
    assert sorted(r.doc_id for r in mix) == sorted(r[0] for r in rows)
    assert all(r.source_size == sizes[r.source] and r.taken == r.size * r.copies and r.copies <= 3 for r in mix)
    targets = shared_by_weight(dict(sizes), {"big": 1.0, "small": 2.0, None: 3.0}, 3.0)  # by code point, null last
    taken = Counter()
    for r in mix:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(targets[r.source])
    assert all(taken[s] == pytest.approx(targets[s], rel=0.03) for s in targets)
    assert len({r.copies for r in mix if r.doc_id == 7}) == 1


@pytest.mark.parametrize("block", [32768, 7])  # with 7, the lists of many tiles are merged in two steps
def test_top_k_is_exact(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK", block)
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 3, 8).astype(float).tolist()) for i in range(300)]
    rows += [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, rows[0][1]), (304, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=5).collect()
    usable = {i: np.floor(64 * np.array(v)) for i, v in rows if v and None not in v and not np.isnan(v).any()}
    want = []
    for q in [i for i in usable if i % 20 == 0]:
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert top_k.top_k(vectors.limit(0), vectors).count() == top_k.top_k(vectors, vectors.limit(0)).count() == 0


def test_top_k_compares_vectors_of_one_length_and_keeps_rows_that_share_an_id(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0]), (2, [0.5, 9.0]), (2, [0.25, 0.0]), (3, [3.0, 0.0]), (None, [9.0, 9.0])],
                                    "vec_id long, embedding array<double>")
    found = top_k.top_k(vectors.where("vec_id < 2"), vectors).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 3, 64 * 192), (0, 2, 2, 64 * 32), (0, 3, 2, 64 * 16)]


@pytest.mark.parametrize("shard_bytes", [32 << 20, 9000])
def test_token_files_and_bpe_round_trip(spark, docs, nothing, monkeypatch, shard_bytes):
    monkeypatch.setattr(token_files, "SHARD_TEXT_BYTES", shard_bytes)
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, ranks = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    out = storage.new_folder(spark, "tokens")
    token_files.write_tokens(docs, out, tokenizer, vocabulary=50_257)
    found, start = by_id(token_files.read_documents(spark, out, token_files.ids_crc32, "long")), 0
    library = bpe.encoder(tokenizer).tokenizer
    for i, text, *_ in made_up_rows():
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert (token_files.shard_index(spark, out).count() > 3) == (shard_bytes < 10_000)
    empty = storage.new_folder(spark, "no-tokens")
    token_files.write_tokens(nothing, empty, tokenizer)
    assert token_files.read_documents(spark, empty, token_files.ids_crc32, "long").count() == 0
    decoded = by_id(bpe.decode(bpe.encode(docs, ranks), ranks))
    assert all(bytes(decoded[i].decoded).decode() == (text or "") for i, text, *_ in made_up_rows())
    assert bpe.encode(nothing, ranks).count() == 0


def test_the_pipeline_ends_in_token_ids(spark, docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    expected = by_id(bpe.encode(docs, ranks))
    assert {i: r.ids for i, r in by_id(corpus_pipeline.tokenise(spark, docs, "")).items()} == {i: r.ids for i, r in expected.items()}


def test_words_encode_like_whole_texts():
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rng, parts = random.Random(1), [" ", "  ", "\n", "\t", "\xa0", "x", "xx", "'s", "00", "é", "日本", "😀", "==", "the", "."]
    table, encoder = bpe.token_bytes(path), bpe.encoder(path)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        spans = bpe.token_spans(ids, table)
        assert not spans or spans[-1][1] == len(text)


def test_near_duplicates(docs, nothing):
    sets, parent = {}, {}
    for i, text, *_ in made_up_rows():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        parent[i] = i

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = by_id(jaccard_join.similar_documents(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), root(i)) for i, s in sets.items()}
    assert jaccard_join.similar_documents(nothing).count() == 0


@pytest.mark.parametrize("crowd", [2, 1 << 15])  # with 2, most repeated names are split by their strings
def test_repeated_passages(docs, nothing, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    first, found = {}, by_id(passages.remove_repeats(docs))
    for i, text, *_ in made_up_rows():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            gone[k:k + 50] |= first.setdefault(data[k:k + 50], i) != i
        assert (found[i].n_removed, bytes(found[i].kept)) == (gone.sum(), np.frombuffer(data, np.uint8)[~gone].tobytes())
    assert passages.remove_repeats(nothing).count() == 0


def test_learned_scores_on_held_out_rows(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang = ["aa", "bb"][i % 2]
        words = ["".join(rng.choices("abcdefgh" if lang == "aa" else "efghijkl", k=5)) for _ in range(40)]
        rows.append((i, ("!! " if i % 5 == 0 else " ").join(words), lang, None, True))
    corpus = spark.createDataFrame([*rows, (900, None, None, None, True), (901, "12 3!", None, None, True)], SCHEMA)
    languages = by_id(language_id.identify(corpus, language_id.train(corpus.where("doc_id < 200"))))
    assert all(languages[i].lang_pred == lang for i, _, lang, *_ in rows[200:])
    assert languages[900].lang_pred == languages[901].lang_pred == "und"
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int")
    scores = by_id(quality.score(corpus, quality.train(corpus, labels)))
    assert min(scores[i].score for i in range(200, 400) if i % 5) > max(scores[i].score for i in range(200, 400, 5))
    domain = by_id(domain_scores.domain_scores(corpus.withColumn("target", F.col("lang") == "aa")))
    assert domain[900].score is None and domain[0].score < domain[1].score


def test_domain_scores_count_every_word_and_pair(spark, docs, nothing, monkeypatch):
    texts = {i: (text or "").lower().split() for i, text, *_ in made_up_rows()}
    models = []
    for chosen in ([i for i in texts if i % 3 == 0], list(texts)):
        words = Counter(w for i in chosen for w in texts[i])
        pairs = Counter(p for i in chosen for p in zip([None, *texts[i]], texts[i]))
        models.append((words, pairs, sum(words.values()), sum(1 for i in chosen if texts[i])))
    vocabulary = len(models[1][0])

    def loss(text, words, pairs, total, begun):
        return sum(-math.log2((pairs[a, b] + 2 * (words[b] + 1) / (total + vocabulary)) / ((begun if a is None else words[a]) + 2))
                   for a, b in zip([None, *text], text)) / len(text)

    marked = docs.withColumn("target", F.col("doc_id") % 3 == 0)
    for often in (1, 40, 10**9):  # all counts sent to every task, some, and none
        monkeypatch.setattr(domain_scores, "OFTEN", often)
        found = by_id(domain_scores.domain_scores(marked))
        assert found.keys() == texts.keys()
        for i, text in texts.items():
            expected = [loss(text, *m) for m in models] if text else [None, None]
            assert found[i].n_words == len(text)
            assert [found[i].target_loss, found[i].background_loss] == (pytest.approx(expected, abs=1e-4) if text else expected)
    assert domain_scores.domain_scores(nothing.withColumn("target", F.lit(True))).count() == 0


def test_wrong_labels_do_not_let_other_languages_in(spark):
    rng = random.Random(4)

    def text(letters: str) -> str:
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))

    foreign = "абвгдежзийклмнопрстуфхцчшщъыьэюя"
    # Made-up languages; a few texts of an unknown one are labelled wrongly on purpose.
    rows = [(i, text(foreign if i % 50 == 0 else "abcdefgh"), "aa", None, True) for i in range(400)]
    others = [(1000 + i, text(foreign if i % 2 else "abcdefgh"), None, None, True) for i in range(20)]
    found = by_id(language_id.identify(spark.createDataFrame(others, SCHEMA), language_id.train(spark.createDataFrame(rows, SCHEMA))))
    assert [found[1000 + i].accepted for i in range(20)] == [i % 2 == 0 for i in range(20)]


def test_numerals_are_not_letters_and_nothing_can_be_learnt_from_an_empty_table(spark, nothing):
    rows = [(i, " ".join(["abc", "bcd", "cab"] * 5), "aa", None, True) for i in range(40)] + [(50, "½ ² ①", None, None, True)]
    corpus = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("clash"))
    found = by_id(language_id.identify(corpus, language_id.train(corpus)))
    assert (found[50].lang_pred, found[50].accepted, found[50].score) == ("und", False, 0)
    assert found[1].lang_pred == "aa" and found[1].accepted
    unlearnt = language_id.train(nothing)
    assert {r.lang_pred for r in language_id.identify(corpus, unlearnt).collect()} == {"und"}
    assert language_id.identify(nothing, unlearnt).count() == 0
    weights = quality.train(nothing, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score(corpus, weights).collect()} == {0.5}
    assert quality.score(nothing, weights).count() == 0


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    rng = random.Random(9)

    def text(n: int = 60) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))  # made-up words

    shared, one, other = text(), text(), text(15)
    rows = [(0, shared), (7, one), (7, shared + " end"), (8, one + " end"), (9, other + " " + one[:100]), (9, text()), (None, shared)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(corpus).collect())
    assert found[:5] == [(-1, 56, None), (0, 56, 0), (7, 56, 7), (7, 57, 0), (8, 57, 7)]
    assert [component for _, _, component in found[5:]] == [9, 9]
    kept = {(r.doc_id, r.text) for r in jaccard_join.drop_near_duplicates(corpus).collect()}
    assert kept == {rows[0], rows[1], rows[4], rows[5], rows[6]}
    removed = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in passages.remove_repeats(corpus).where("doc_id IS NOT NULL").collect())
    size = {i: len(t) for i, (_, t) in enumerate(rows)}
    assert removed == sorted([(0, size[0], 0), (7, size[1], 0), (7, size[2], size[0]), (8, size[3], size[1]), (9, size[4], 100), (9, size[5], 0)])


def test_all_stages_of_the_pipeline(spark, docs, nothing):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for table in (docs, nothing):
        now = table
        for name, stage in corpus_pipeline.STAGES:
            now = storage.written(stage(spark, now, ""), "test-stage")
            if name != "tokens":
                assert now.columns == table.columns
        texts = {i: t for i, t, *_ in made_up_rows()}
        decoded = by_id(bpe.decode(now, ranks))
        assert all(bytes(r.decoded).decode() == (texts[i] or "") for i, r in decoded.items())
        assert bool(decoded) == (table is docs)


def test_spans_of_tokens_cover_the_text(spark, docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for r in bpe.encode(docs, ranks, spans_col="spans", decoded_col="decoded").collect():
        assert len(r.spans) == len(r.ids) // 4 and bytes(r.decoded).decode() == (r.text or "")
        assert not r.spans or (r.spans[0]["from"], r.spans[-1]["to"]) == (0, len(r.text))
        assert all(a["to"] >= b["from"] for a, b in zip(r.spans, r.spans[1:]))
