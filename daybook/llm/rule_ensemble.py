"""Quality classifier: a sparse ensemble of rules over text statistics.

Small boosted trees are grown on labelled statistics, and every path from a root becomes a
rule, a conjunction of thresholds. A logistic model with a lasso penalty keeps the few rules
that matter. The result is a short weighted list of readable conditions, compiled into one
Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from daybook.llm import wordblocks as wb
from daybook.llm.frames import add_from_text

STATISTICS = {
    "n_words": "number of words",
    "word_length": "mean bytes of a word",
    "long_word_share": "share of words over 20 bytes",
    "symbol_share": "share of bytes that are #*$%&|<>",
    "upper_share": "share of bytes that are A-Z",
    "digit_share": "share of bytes that are digits",
    "exclaim_share": "share of bytes that are ! or ?",
    "stop_share": "full stops by word",
    "comma_share": "commas by word",
    "symbol_word_share": "share of words without a letter or digit",
    "distinct_share": "share of different words",
    "stutter_share": "share of words equal to the word before",
    "repeated_share": "share of five-word windows seen earlier in the text",
    "repeated_line_share": "share of lines equal to an earlier one",
    "line_words": "words by line",
}

SAMPLE_DOCUMENTS = 16_000
_BINS = 32


def statistics_of(texts: pa.Array) -> list[pa.Array]:
    """The statistics of each text, in the order of `STATISTICS`; all are 0 for an empty one."""
    b = wb.text_bytes(texts)
    w = wb.words_of(b)
    n_bytes = np.maximum(np.diff(b.offsets), 1)
    n = np.diff(w.bounds)
    words = np.maximum(n, 1)
    length = w.end - w.start
    share = lambda table: wb.sums(table[b.raw], b.offsets) / n_bytes
    only = lambda chars: np.isin(np.arange(256), list(chars))
    letters = np.concatenate([[0], np.cumsum(wb.ALPHANUMERIC[b.data])])
    same = np.zeros(len(w.hash), bool)
    same[1:] = w.hash[1:] == w.hash[:-1]
    same[w.bounds[:-1][n > 0]] = False
    windows, edges = wb.windows(w.hash, w.bounds, 5)
    _, new_edges = wb.distinct(windows, edges)
    _, word_edges = wb.distinct(w.hash, w.bounds)
    lines = wb.words_of(b, ~only(b"\n"))
    _, line_edges = wb.distinct(lines.hash, lines.bounds)
    n_windows, n_lines = np.diff(edges), np.diff(lines.bounds)
    made = [
        n, wb.sums(length, w.bounds) / words, wb.sums(length > 20, w.bounds) / words,
        share(only(b"#*$%&|<>")), share(wb.byte_set((65, 90))), share(wb.byte_set((48, 57))), share(only(b"!?")),
        wb.sums(only(b".")[b.raw], b.offsets) / words, wb.sums(only(b",")[b.raw], b.offsets) / words,
        wb.sums(letters[w.end] == letters[w.start], w.bounds) / words,
        np.diff(word_edges) / words,
        wb.sums(same, w.bounds) / words,
        (n_windows - np.diff(new_edges)) / np.maximum(n_windows, 1),
        (n_lines - np.diff(line_edges)) / np.maximum(n_lines, 1),
        n / np.maximum(n_lines, 1),
    ]
    return [pa.array(x.astype(np.float64)) for x in made]


def add_statistics(df: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """Add a struct with the statistics of each whole text; a null text counts as empty."""
    inner = StructType([StructField(name, DoubleType()) for name in STATISTICS])

    def make():
        return lambda texts: [pa.StructArray.from_arrays(statistics_of(texts), names=list(STATISTICS))]

    return add_from_text(df, text, StructType([StructField(into, inner)]), make)


@dataclass(frozen=True)
class Condition:
    """`statistic` is at most the threshold, or above it."""

    statistic: str
    above: bool
    threshold: float

    def column(self, statistics: str) -> Column:
        value = F.col(f"{statistics}.{self.statistic}")
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, statistics: str = "statistics") -> Column:
        """Probability of label 1 as a column expression over the statistics struct."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            holds = reduce(lambda a, b: a & b, [c.column(statistics) for c in conditions])
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _tree_rules(bins: np.ndarray, target: np.ndarray, rows: np.ndarray, depth: int, least: int,
                path: tuple, out: list) -> np.ndarray:
    """Grow a regression tree; add each node's path to `out`, and return the leaf means by row."""
    fitted = np.full(len(rows), target[rows].mean())
    if depth == 0 or len(rows) < 2 * least:
        return fitted
    own = bins[rows]
    n_features = own.shape[1]
    cells = (own + np.arange(n_features) * _BINS).ravel()
    count = np.bincount(cells, minlength=n_features * _BINS).reshape(n_features, _BINS).cumsum(1)[:, :-1]
    total = np.bincount(cells, np.repeat(target[rows], n_features), n_features * _BINS).reshape(n_features, _BINS)
    left, everything = total.cumsum(1)[:, :-1], target[rows].sum()
    right_count = len(rows) - count
    gain = left**2 / np.maximum(count, 1) + (everything - left)**2 / np.maximum(right_count, 1)
    gain[(count < least) | (right_count < least)] = -np.inf
    feature, cell = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[feature, cell] <= everything**2 / len(rows) + 1e-9:
        return fitted
    above = own[:, feature] > cell
    for side in (False, True):
        here = (*path, (int(feature), side, int(cell)))
        out.append(here)
        fitted[above == side] = _tree_rules(bins, target, rows[above == side], depth - 1, least, here, out)
    return fitted


def _shortest(path: tuple) -> tuple:
    """The path with only the tightest threshold of each statistic and side."""
    tightest: dict = {}
    for feature, above, cell in path:
        held = tightest.get((feature, above), cell)
        tightest[feature, above] = max(held, cell) if above else min(held, cell)
    return tuple(sorted((f, above, cell) for (f, above), cell in tightest.items()))


def _lasso(z: np.ndarray, y: np.ndarray, penalty: float, steps: int = 300) -> np.ndarray:
    """Logistic weights with a lasso penalty on all but the last, by accelerated proximal steps."""
    n = len(y)
    v = np.ones(z.shape[1])
    for _ in range(20):  # largest eigenvalue, for the step size
        v = z.T @ (z @ v)
        v /= np.linalg.norm(v)
    rate = 4 * n / np.linalg.norm(z.T @ (z @ v))
    w = np.zeros(z.shape[1])
    ahead, t = w.copy(), 1.0
    for _ in range(steps):
        slope = z.T @ (1 / (1 + np.exp(-(z @ ahead))) - y) / n
        new = ahead - rate * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / t_new * (new - w), new, t_new
    return w


def fit(values: np.ndarray, y: np.ndarray, names: list[str], trees: int = 40, depth: int = 3,
        penalty: float = 0.002, seed: int = 7) -> RuleEnsemble:
    """Learn the ensemble from a matrix of statistics and 0/1 labels.

    Without rows it scores 0.5, and with one label only it scores that label's share, which
    is smoothed by one case of each label.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return RuleEnsemble(base, ())
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, _BINS + 1)[1:-1])) for column in values.T]
    bins = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, values.T)], axis=1)
    rng, margin, paths = np.random.default_rng(seed), np.full(len(y), base), []
    for _ in range(trees):
        rows = np.flatnonzero(rng.random(len(y)) < 0.5)
        if not len(rows):
            continue
        found: list = []
        gap = y - 1 / (1 + np.exp(-margin))
        margin[rows] += _tree_rules(bins, gap, rows, depth, max(5, len(y) // 500), (), found)
        paths += found
    rules = list(dict.fromkeys(map(_shortest, paths)))
    if not rules:
        return RuleEnsemble(base, ())
    holds = np.stack([np.all([(bins[:, f] > c) == side for f, side, c in r], axis=0) for r in rules], axis=1)
    scale = np.sqrt(np.maximum(holds.mean(0) * (1 - holds.mean(0)), 1e-4))
    z = np.column_stack([holds / scale, np.ones(len(y))])
    weights = _lasso(z, y, penalty)
    kept = np.flatnonzero(np.abs(weights[:-1]) > 1e-6)
    return RuleEnsemble(float(weights[-1]), tuple(
        (tuple(Condition(names[f], side, float(edges[f][c])) for f, side, c in rules[k]), float(weights[k] / scale[k]))
        for k in kept))


def train(sample: DataFrame, label: str = "quality") -> RuleEnsemble:
    """Learn from a bounded sample of labelled documents; only their statistics are collected."""
    rows = add_statistics(sample).select(label, "statistics.*").toPandas()
    return fit(rows[list(STATISTICS)].to_numpy(float), rows[label].to_numpy(float), list(STATISTICS))
