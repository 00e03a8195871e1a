"""Near duplicates, nearest vectors, components and packing against brute force."""

import random

import numpy as np
import pytest

from daybook.llm import ngram_join, packing, vector_search


def _grams(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, size, percent):
    rng = random.Random(size)
    base = [[f"w{rng.randrange(300)}" for _ in range(rng.randrange(30, 120))] for _ in range(12)]
    rows = [(i, t) for i, t in enumerate([None, "", "Hi", "hi", "a b", "A  b", "a b c"])]
    for i in range(10, 190):  # copies with few changed words, so that links form chains
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    got = {r.doc_id: r for r in ngram_join.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id bigint, text string"), size=size, percent=percent).collect()}
    sets = {i: _grams(t, size) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    assert {i: r.component_id for i, r in got.items()} == root
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_factor_one_finds_the_nearest(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 8)) * rng.random((1500, 1)) * 3
    vectors[200:500] = vectors[200]  # many equal vectors: ties go to the smaller id
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] + [1.0] * 7), (9004, [None] + [1.0] * 7)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<double>")
    found = vector_search.nearest(df, df.where("vec_id % 20 = 0"), k=5, factor=1.0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 1500, 20):
        scores = np.einsum("rd,d->r", vectors, vectors[q])
        scores[q] = -np.inf
        assert got[q] == np.lexsort((np.arange(1500), -scores))[:5].tolist()
    assert set(got) == set(range(0, 1500, 20))


def test_packing_is_gapless_and_tight(spark):
    rng = np.random.default_rng(7)
    lengths = rng.integers(1, 101, 2000).tolist() + [100, 100, 1]
    df = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id bigint, length bigint")
    packed = packing.pack_pieces(df, capacity=100).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (ends - packed.length == packed.offset).all() and ends.max() <= 100
    assert sorted(packed.doc_id) == list(range(len(lengths)))
    assert packed.sequence_id.nunique() <= sum(lengths) / 100 * 1.01 + 1
    assert packing.pack_pieces(df.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


@pytest.mark.parametrize("total", [1, 7, 8, 9, 16, 17])
def test_only_the_first_piece_is_shorter(total):
    pieces = packing.cut(total, 8)
    assert sum(n for _, n in pieces) == total and all(n == 8 for _, n in pieces[1:]) and pieces[0][1] <= 8


def test_ids_are_those_of_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(packing.default_vocabulary_path())
    reference.encode_special_tokens = True  # control strings inside a text are ordinary text
    texts = [None, "", "Hello  world, it's 1999!\n\n ok", "a<|endoftext|>b", "Ünï 漢字 \U0001F600", "word " * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    ids = {}
    for r in packing.token_pieces(df, packing.read_vocabulary(packing.default_vocabulary_path())).orderBy("doc_id", "piece").collect():
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert ids == {i: reference.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
