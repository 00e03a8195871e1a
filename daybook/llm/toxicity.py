"""Toxicity by multiple-instance learning: documents carry the labels, sentences the scores.

A sentence's probability is a logistic function of its words. A document is toxic if any
sentence is, so its score is the noisy-or of its sentences. Those without any telling word
count as one together, so a long clean text scores no higher than a short one. Training fits the word weights
to the document labels through that noisy-or; no sentence is ever labelled. The same weights
then point to the offending sentences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from daybook.llm import wordblocks as wb
from daybook.llm.frames import add_from_text

SAMPLE_DOCUMENTS = 6_000
MAX_WORDS = 1_000      # words with a weight; the candidates that best tell the labels apart
_BREAKS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass(frozen=True)
class SentenceModel:
    """Word weights by ascending word hash, and the weight every sentence starts from."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _sentences(b: wb.Bytes, w: wb.Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the number of its sentence in the slice and whether it opens it."""
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[b.data])])
    part = breaks[w.start]
    opens = np.ones(len(part), bool)
    opens[1:] = part[1:] != part[:-1]
    opens[w.bounds[:-1][np.diff(w.bounds) > 0]] = True
    return np.cumsum(opens) - 1, opens


def _packed_words(texts: pa.Array) -> list[pa.Array]:
    b = wb.text_bytes(texts)
    w = wb.words_of(b, wb.ALPHANUMERIC)
    sentence, _ = _sentences(b, w)
    cuts = list(zip(w.bounds[:-1], w.bounds[1:]))
    return [pa.array([w.hash[i:j].tobytes() for i, j in cuts], pa.binary()),
            pa.array([(sentence[i:j] - sentence[i:i + 1]).astype("<i4").tobytes() for i, j in cuts], pa.binary())]


def train(sample: DataFrame, label: str = "toxic") -> SentenceModel:
    """Learn from a bounded sample of labelled documents, whose word hashes are collected."""
    fields = StructType([StructField("words", BinaryType()), StructField("sentences", BinaryType())])
    rows = add_from_text(sample, "text", fields, lambda: _packed_words).select(label, "words", "sentences").toPandas()
    words = [np.frombuffer(x, np.uint64) for x in rows["words"]]
    sentences = [np.frombuffer(x, "<i4") for x in rows["sentences"]]
    return fit(words, sentences, rows[label].to_numpy(bool))


def _telling_words(words: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The words whose presence speaks most clearly for the label, by ascending hash."""
    found = [np.unique(x) for x in words]
    of = np.repeat(toxic, [len(x) for x in found])
    vocabulary, place = np.unique(np.concatenate(found), return_inverse=True)
    a = np.bincount(place[of], minlength=len(vocabulary))
    n = np.bincount(place, minlength=len(vocabulary))
    expected = n * toxic.mean()
    chi = np.where((a > expected) & (a >= 3), (a - expected)**2 / np.maximum(expected * (1 - toxic.mean()), 1e-9), 0)
    best = np.argsort(-chi, kind="stable")[:MAX_WORDS]
    return np.sort(vocabulary[best[chi[best] > 6.6]])  # 1 % level of a chi-square test


def fit(words: list[np.ndarray], sentences: list[np.ndarray], toxic: np.ndarray,
        steps: int = 400, penalty: float = 0.3) -> SentenceModel:
    """Fit the weights to word hashes and sentence numbers of each document and its label.

    Without rows or with one label only there are no word weights, and every text gets about
    that label's smoothed share.
    """
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    none = SentenceModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    if len(np.unique(toxic)) < 2:
        return none
    chosen = _telling_words(words, toxic)
    if not len(chosen):
        return none
    counts = np.array([x[-1] + 1 if len(x) else 0 for x in sentences])
    first = np.cumsum(counts) - counts
    all_words = np.concatenate(words)
    at = np.minimum(np.searchsorted(chosen, all_words), len(chosen) - 1)
    hit = chosen[at] == all_words
    sentence = np.concatenate([s + f for s, f in zip(sentences, first)])[hit]
    used, sentence = np.unique(sentence, return_inverse=True)
    word, doc = at[hit], np.searchsorted(first + counts, used, "right")
    plain = np.minimum(counts - np.bincount(doc, minlength=len(toxic)), 1)  # whether any lacks a chosen word

    x = np.append(np.full(len(chosen), 1.0), -6.0)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        z = x[-1] + np.bincount(sentence, x[word], len(used))
        p, p_plain = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-x[-1]))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(toxic)) + plain * np.log1p(-p_plain))
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-6), 1.0)
        by_sentence = pull[doc] * p
        slope = np.append(np.bincount(word, by_sentence[sentence], len(chosen)) + penalty * np.sign(x[:-1]),
                          by_sentence.sum() + (pull * plain).sum() * p_plain)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    kept = np.abs(x[:-1]) > 0.2
    return SentenceModel(chosen[kept], x[:-1][kept], float(x[-1]))


def _scores(texts: pa.Array, model: SentenceModel, likely: np.ndarray, threshold: float) -> list[pa.Array]:
    b = wb.text_bytes(texts)
    w = wb.words_of(b, wb.ALPHANUMERIC)
    sentence, opens = _sentences(b, w)
    # Few words have a weight: a small table rules out most before the exact lookup.
    near = np.flatnonzero(likely[w.hash >> np.uint64(48)])
    at = np.minimum(np.searchsorted(model.words, w.hash[near]), max(len(model.words) - 1, 0))
    hit = model.words[at] == w.hash[near] if len(model.words) else np.zeros(len(near), bool)
    used, back = np.unique(sentence[near[hit]], return_inverse=True)
    p = 1 / (1 + np.exp(-model.bias - np.bincount(back, model.weights[at[hit]], len(used))))
    opening = np.flatnonzero(opens)
    doc = np.searchsorted(w.bounds, opening[used], "right") - 1
    plain = np.minimum(np.maximum(wb.sums(opens, w.bounds), 1) - np.bincount(doc, minlength=len(texts)), 1)
    clean = plain * -np.log1p(np.exp(model.bias)) + np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts))

    ends = np.append(opening[1:], len(w.start)) - 1  # last word of each sentence
    points = np.concatenate([[0], np.cumsum((b.data & 0xC0) != 0x80)])
    found: list[list] = [[] for _ in range(len(texts))]
    for s, d, q in zip(used.tolist(), doc.tolist(), p.tolist()):
        if q >= threshold:
            base = points[b.offsets[d]]
            found[d].append({"start": int(points[w.start[opening[s]]] - base),
                             "end": int(points[w.end[ends[s]]] - base), "probability": q})
    return [pa.array(1 - np.exp(clean)), pa.array(found, pa.list_(pa.struct([
        ("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])))]


def score_texts(df: DataFrame, model: SentenceModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add `toxicity` (0 to 1) and `toxic_sentences`, the places of sentences at or above the threshold.

    Places run from a sentence's first word to its last, in code points, end exclusive. A null,
    empty or wordless text counts as one sentence without any telling word.
    """
    place = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("probability", DoubleType())])
    fields = StructType([StructField("toxicity", DoubleType()), StructField("toxic_sentences", ArrayType(place))])
    likely = np.zeros(1 << 16, bool)
    likely[model.words >> np.uint64(48)] = True
    return add_from_text(df, text, fields, lambda: lambda texts: _scores(texts, model, likely, threshold))
