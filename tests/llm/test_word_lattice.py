"""Word probabilities against all segmentations listed one by one, and what training improves."""

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import word_lattice as wl


@pytest.fixture(scope="module")
def pieces():
    return wl.read_pieces(wl.default_pieces_path())


def segmentations(text, pieces):
    if not text:
        yield []
    for n in range(1, len(text) + 1):
        if text[:n] in pieces.index:
            k = pieces.index[text[:n]]
            yield from ([(k, pieces.log_p[k]), *rest] for rest in segmentations(text[n:], pieces))


def test_probability_sums_over_all_segmentations(pieces):
    lattice = wl.Lattice(pieces)
    for word in ("a", "the", "there", "training", "über", "xyzzy."):
        ways = list(segmentations(wl.WORD_START + word, pieces))
        chances = [math.exp(sum(s for _, s in way)) for way in ways]
        assert math.exp(lattice.log_probability(word)) == pytest.approx(sum(chances))
        expected, counts = collections.Counter(), np.zeros(len(pieces.log_p))
        for way, chance in zip(ways, chances):
            expected.update({k: 0 for k, _ in way})
            for k, _ in way:
                expected[k] += 3 * chance / sum(chances)
        lattice.expected(word, 3.0, counts)
        assert {k: pytest.approx(v) for k, v in expected.items()} == {k: counts[k] for k in np.flatnonzero(counts)}


def test_characters_outside_the_vocabulary_and_long_words(pieces):
    lattice = wl.Lattice(pieces)
    assert -math.inf < lattice.log_probability("\U0001F9FF") < lattice.log_probability("a")
    assert -math.inf < lattice.log_probability("ab" * 100_000) < -100_000


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def test_scores_match_counts_by_hand(spark, pieces):
    texts = ["The cat sat", "the CAT ran. ", "", None, " \t\n", "dog\x0bcat Über über", "the cat sat", "z" * 5000, "the " * 30_000]
    rows = [(i, t, i % 3 != 0, "clash") for i, t in enumerate(texts)] + [(None, "no id", None, "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean, score string").repartition(3)
    got = wl.score_texts(docs, F.col("learn"), pieces).collect()
    assert len(got) == len(rows)
    learned = collections.Counter(w for _, t, learn, _ in rows if learn for w in words(t))
    total = sum(learned.values())
    texts.append("no id")
    for r in got:
        held = words(texts[-1 if r.doc_id is None else r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(held), sum(w in learned for w in held), total)
        assert r.base_score == pytest.approx(sum(math.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in held))
        assert -math.inf < r.score < 0


def test_nothing_to_learn_from(spark, pieces):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    row = wl.score_texts(docs, F.lit(False), pieces).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0)
    assert wl.score_texts(docs.where("doc_id = 2"), F.lit(True), pieces).collect() == []


def test_training_makes_other_texts_likelier(spark, sf001, pieces):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    blocks = wl.text_blocks(docs, F.col("doc_id") % 5 != 0)
    mean = [wl.score_blocks(blocks, wl.train(blocks, pieces, rounds)).where("doc_id % 5 = 0")
            .agg(F.sum("score") / F.sum("n_tokens")).first()[0] for rounds in (0, 1, 2)]
    assert mean[0] < mean[1] - 2 and mean[1] < mean[2]
