"""Quality rules learned as a decision list, in built-in Spark functions only.

Sequential covering learns one rule after another: a conjunction of thresholds is grown until
it covers almost only rejected documents, pruned on rows it hasn't seen, and kept if it holds
there; the documents it covers are then set aside. The list becomes one ordered conditional
expression over statistics that are themselves column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 12_000
_WINDOW = 5
_SPACE = "\t\n\x0b\f\r"

# What the rules look at, each as an expression over the counts of `add_counts`.
STATISTICS = {
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "words_per_line": "n_words / n_lines",
}


def add_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by counts over the whole of it; a null text counts as empty.

    Words are runs of characters other than ASCII white space. `word_chars` counts their code
    points, `n_symbols` the characters #*$%&|<>, `n_dup_lines` the lines with a word that equal
    an earlier line, and `n_repeat_words` the words inside five-word windows that occur twice
    or more in the text, the first time included. The other columns pass through, unless they
    bear one of these names.
    """
    made = ["word_chars", "n_symbols", "n_words", "n_distinct_words", "n_lines", "n_dup_lines", "n_repeat_words"]
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in (text, *made)]).alias("__row")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    size = lambda c: F.size(c).cast("bigint")
    spaced = df.select(row, body.alias("__text"), F.translate(body, _SPACE, " " * len(_SPACE)).alias("__spaced"))
    split = spaced.select(
        "__row", F.array_remove(F.split("__spaced", " "), "").alias("__words"),
        F.filter(F.split("__text", "\n"), lambda x: F.length(F.translate(x, " " + _SPACE, "")) > 0).alias("__lines"),
        (F.length("__text") - F.length(F.translate("__text", "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        F.length(F.replace(F.col("__spaced"), F.lit(" "), F.lit(""))).cast("bigint").alias("word_chars"))
    word = F.col("__words")
    hashes = F.when(F.size(word) >= _WINDOW, F.transform(
        F.slice(word, 1, F.greatest(F.size(word) - (_WINDOW - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[word[i + k] for k in range(1, _WINDOW)])))
    counted = split.select(
        "__row", "word_chars", "n_symbols", size("__words").alias("n_words"),
        size(F.array_distinct("__words")).alias("n_distinct_words"), size("__lines").alias("n_lines"),
        (size("__lines") - size(F.array_distinct("__lines"))).alias("n_dup_lines"), hashes.alias("__windows"))
    # Only texts with a repeated window need their windows in order, to find which ones repeat.
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    ordered = counted.withColumn("__windows", F.when(repeats, F.array_sort(
        F.transform("__windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    w = F.col("__windows")
    twice = F.filter(w, lambda x, i: (x["hash"] == F.get(w, i - 1)["hash"]) | (x["hash"] == F.get(w, i + 1)["hash"]))
    places = F.array_sort(F.transform(twice, lambda x: x["at"]))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda held, at: F.struct(
        (at + _WINDOW).alias("end"), (held["n"] + at + _WINDOW - F.greatest(held["end"], at)).alias("n")))
    return ordered.select("__row.*", *made[:-1], F.coalesce(covered["n"], F.lit(0)).cast("bigint").alias(made[-1]))


def statistic(name: str) -> Column:
    """A statistic over the counts; 0 where a text has no words."""
    return F.coalesce(F.try_divide(*[F.col(c) for c in STATISTICS[name].split(" / ")]), F.lit(0.0)).cast("double")


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    value: float

    def holds(self, row: dict) -> bool:
        return (row[self.statistic] > self.value) == self.above

    def column(self) -> Column:
        value = statistic(self.statistic)
        return value > self.value if self.above else value <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


def _covers(rule: Rule, row: dict) -> bool:
    return all(t.holds(row) for t in rule)


def _purity(rule: Rule, rows: list[dict], target: str) -> tuple[int, int]:
    found = [row[target] for row in rows if _covers(rule, row)]
    return sum(found), len(found) - sum(found)


def _grow(rows: list[dict], target: str, cuts: dict[str, list[float]]) -> Rule:
    """Add the threshold with the greatest information gain until only target rows are covered."""
    rule: Rule = ()
    while True:
        hits = sum(r[target] for r in rows)
        if hits in (0, len(rows)):
            return rule
        before, best, best_gain = math.log2(hits / len(rows)), None, 1e-9
        for name, values in cuts.items():
            ordered = sorted((r[name], r[target]) for r in rows)
            n = p = 0
            for cut in values:
                while n < len(ordered) and ordered[n][0] <= cut:
                    p += ordered[n][1]
                    n += 1
                for above, p_side, n_side in ((False, p, n), (True, hits - p, len(ordered) - n)):
                    gain = p_side * (math.log2(p_side / n_side) - before) if p_side else 0
                    if gain > best_gain:
                        best, best_gain = Threshold(name, above, cut), gain
        if best is None:
            return rule
        rule = (*rule, best)
        rows = [r for r in rows if best.holds(r)]


def _prune(rule: Rule, rows: list[dict], target: str) -> Rule:
    """The beginning of the rule that does best on rows it wasn't grown on; the shortest at a tie."""
    def worth(n: int) -> float:
        hits, misses = _purity(rule[:n], rows, target)
        return (hits - misses) / (hits + misses) if hits + misses else -1.0

    return rule[:max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))] if rule else rule


def learn(rows: list[dict], target: str = "rejected", max_rules: int = 12, cuts: int = 48) -> list[Rule]:
    """Learn an ordered list of rules, each of which rejects; no rows or one label gives no rules."""
    rules: list[Rule] = []
    rest = sorted(rows, key=lambda r: tuple(r[name] for name in STATISTICS))
    while len(rules) < max_rules and any(r[target] for r in rest):
        grow, prune = [r for i, r in enumerate(rest) if i % 3], rest[::3]
        ordered = {name: sorted(r[name] for r in grow) for name in STATISTICS}
        values = {name: sorted({v[len(v) * k // cuts] for k in range(1, cuts)}) for name, v in ordered.items() if v}
        rule = _prune(_grow(grow, target, values), prune, target)
        hits, misses = _purity(rule, prune, target)
        if not rule or hits < 2 or misses > 0.2 * hits:
            break
        rules.append(rule)
        rest = [r for r in rest if not _covers(rule, r)]
    return rules


def train(sample: DataFrame, label: str = "quality") -> list[Rule]:
    """Learn from a bounded sample of labelled documents; only their statistics are collected."""
    counts = add_counts(sample.withColumn("__rejected", 1 - F.col(label)))
    rows = counts.select(F.col("__rejected").alias("rejected"), *[statistic(n).alias(n) for n in STATISTICS]).collect()
    return learn([r.asDict() for r in rows])


def accepted(rules: list[Rule]) -> Column:
    """False for the first rule that holds, true if none does."""
    out = F.lit(True)
    for rule in reversed(rules):
        holds = rule[0].column()
        for threshold in rule[1:]:
            holds = holds & threshold.column()
        out = F.when(holds, False).otherwise(out)
    return out
