"""Personal data by weak supervision: several labelers vote on candidate spans.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers; looser ones
propose further candidates of the same kinds. A format check, a gazetteer, the words before
a span, the characters around it and the numbers among which it stands each vote for or
against it, or abstain. Expectation
maximisation estimates from all votes of the corpus how reliable each labeler is, and the
resulting probabilities train the final classifier of spans. Spans of the strict patterns
always stay; the classifier decides on the others.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from daybook.llm.frames import add_from_text

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("format", "gazetteer", "context", "surroundings", "crowd")
ACCEPTED = 0.9
# Chances of a vote against, none and for, which a labeler is believed to have before any vote is
# seen, and how many votes this belief is worth. False spans mirror true ones.
PRIOR_CHANCES, PRIOR_VOTES = (0.1, 0.3, 0.6), 20
# More digits than these right around a number make it part of a table, not a card or phone.
CROWD_DIGITS, CROWD_REACH = 48, 120

# Every number-like span lies within such a run, so one scan of the text finds them all.
_NUMERIC_RUN = re.compile(r"[0-9+][0-9 ().+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# Candidates beyond the strict patterns.
_SPELLED_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,8}")
_TABLE_START, _TABLE_END = re.compile(r"[0-9\s.,;|+()-]*"), re.compile(r"[0-9\s.,;|+()-]*\Z")
_DIGIT_GROUP = re.compile(r"[0-9]+")
_NATIONAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")

# Endings of common mail domains.
_ENDINGS = frozenset("com org net edu gov info biz io de fr es it uk eu nl ch at tr ru cn jp in br ca au".split())
# Words that announce personal data of a kind, and words that announce other numbers.
_CUES = {
    "email": re.compile(r"mail|contact|write|reach", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|client", re.I),
    "card": re.compile(r"card|visa|credit|payment|account", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|contact", re.I),
}
_OTHER = re.compile(r"version|isbn|order|invoice|serial|release|page|section|total", re.I)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and _luhn(digits)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long runs cost no retries."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the strict patterns find, in the order of kind and place."""
    found: dict[str, list] = {kind: [] for kind in KINDS}
    found["email"] = list(_emails(text)) if "@" in text else []
    for run in _NUMERIC_RUN.finditer(text):
        a, b = run.span()
        if b - a < 7:
            continue
        for m in _IP.finditer(text, a, b):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found["ip"].append(m.span())
        for m in _CARD.finditer(text, a, b):
            if _is_card(_digits(m[0])):
                found["card"].append(m.span())
        for m in _PHONE.finditer(text, a, b):
            if 9 <= len(_digits(m[0])) <= 15:
                found["phone"].append(m.span())
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def _cards_among_digits(text: str) -> Iterator[tuple[int, int]]:
    """Card numbers made of whole digit groups in runs that are no card number as a whole.

    Such a run may hold several cards, or a card and its expiry date or security code. All
    readings with a valid checksum are given, so they may overlap.
    """
    for run in _NUMERIC_RUN.finditer(text):
        if run.end() - run.start() < 14:
            continue
        for m in _CARD.finditer(text, *run.span()):
            if len(m[0]) < 14 or _is_card(_digits(m[0])):
                continue
            groups = [g.span() for g in _DIGIT_GROUP.finditer(text, *m.span())]
            for i, (start, _) in enumerate(groups):
                digits = ""
                for a, b in groups[i:i + 19]:
                    if len(digits) + b - a > 19:
                        break
                    digits += text[a:b]
                    if _is_card(digits):
                        yield start, b


def _crowded(text: str, start: int, end: int) -> bool:
    """Whether a number stands in a long row or table of numbers."""
    before, after = text[max(0, start - CROWD_REACH):start], text[end:end + CROWD_REACH]
    return len(_digits(_TABLE_END.search(before)[0])) + len(_digits(_TABLE_START.match(after)[0])) > CROWD_DIGITS


def _votes(text: str, kind: str, start: int, end: int, strict: bool) -> tuple[int, ...]:
    """A vote of each labeler: 1 for personal data, -1 against it, 0 for none."""
    span, before = text[start:end], text[max(0, start - 40):start]
    digits = _digits(span)
    if kind == "email":
        known = span.rpartition(".")[2].strip(" )]").lower() in _ENDINGS
    elif kind == "ip":
        known = span.split(".")[0] not in ("0", "127", "255")
    elif kind == "card":
        known = digits[0] in "3456"
    else:
        known = len(set(digits)) > 2 and digits.lstrip("1")[:1] not in ("", "0")
    cue = 1 if _CUES[kind].search(before) else -1 if _OTHER.search(before) else 0
    inside = (start > 0 and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())
    crowd = 0 if kind == "email" else -1 if _crowded(text, start, end) else 1
    return int(strict), 1 if known else -1, cue, -1 if inside else 1, crowd


def candidates(text: str) -> list[dict]:
    """All candidate spans with their votes; those beyond the strict patterns overlap none of them."""
    out = [(k, a, b, True) for k, a, b in base_spans(text)]
    taken = sorted((a, b) for _, a, b, _ in out)
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    looser = [("card", span) for span in _cards_among_digits(text)]
    looser += [("phone", m.span()) for m in _NATIONAL_PHONE.finditer(text)]
    if "at)" in text or "at]" in text:
        looser += [("email", m.span()) for m in _SPELLED_EMAIL.finditer(text)]
    out += [(kind, a, b, False) for kind, (a, b) in looser if reach[bisect_left(starts, b)] <= a]
    out.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
    return [{"kind": k, "start": a, "end": b, "base": strict, "votes": _votes(text, k, a, b, strict)}
            for k, a, b, strict in out]


_SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()),
                    StructField("base", BooleanType()), StructField("votes", ArrayType(IntegerType()))])


def add_candidates(df: DataFrame, text: str = "text", into: str = "candidates", keep_text: bool = True) -> DataFrame:
    """Add the candidate spans of each whole text, in code points; a null text has none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("base", pa.bool_()), ("votes", pa.list_(pa.int32()))]))
    return add_from_text(df, text, StructType([StructField(into, ArrayType(_SPAN))]),
                         lambda: lambda texts: [pa.array([candidates(t) for t in texts.to_pylist()], kind)], keep_text)


def vote_counts(found: DataFrame) -> list[tuple[str, tuple[int, ...], int]]:
    """How often each combination of votes occurs in the corpus; at most 243 for each kind."""
    spans = found.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes").count()
    return [(r["kind"], tuple(r["votes"]), r["count"]) for r in spans.orderBy("kind", "votes").collect()]


def label_votes(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Probability that spans with given votes are personal data, by expectation maximisation.

    Each labeler has its own chances of voting for, against or not at all, for true and for
    false spans. The estimate starts from the majority. Votes that the corpus hardly holds keep
    the meaning that labelers are believed to give them, so a vote against counts even if no
    span had one so far.
    """
    belief = PRIOR_VOTES * np.array(PRIOR_CHANCES)
    p = np.clip(0.5 + 0.15 * votes.sum(1), 0.05, 0.95)
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(steps):
        sides = []
        for weight, believed in ((p * counts, belief), ((1 - p) * counts, belief[::-1])):
            chance = np.einsum("i,ijv->jv", weight, cast) + believed
            chance /= chance.sum(1, keepdims=True)
            prior = (weight.sum() + 1) / (counts.sum() + 2)
            sides.append(np.log(prior) + np.einsum("ijv,jv->i", cast, np.log(chance)))
        p = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -30, 30)))
    return p


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights of a kind's votes, with the intercept last."""

    weights: dict[str, tuple[float, ...]]

    def probability(self, span: Column) -> Column:
        out = F.lit(0.0)
        for kind, weights in self.weights.items():
            total = F.lit(weights[-1])
            for k, w in enumerate(weights[:-1]):
                total = total + w * span["votes"][k]
            out = F.when(span["kind"] == kind, 1 / (1 + F.exp(-total))).otherwise(out)
        return out


def train(counts: list[tuple[str, tuple[int, ...], int]], steps: int = 500) -> SpanClassifier:
    """Fit the span classifier to the labelers' combined opinion on all candidates.

    Combinations of votes that don't occur take part with a small weight, so that the classifier
    knows what to make of them in another text.
    """
    possible = list(product((-1, 0, 1), repeat=len(LABELERS)))
    weights = {}
    for kind in sorted({k for k, _, _ in counts}):
        seen = {v: n for k, v, n in counts if k == kind}
        votes, n = np.array(possible), np.array([seen.get(v, 0) for v in possible], float)
        target = label_votes(votes, n)
        n += max(n.sum(), 1) / len(n)
        x = np.column_stack([votes, np.ones(len(votes))])
        w = np.zeros(x.shape[1])
        for _ in range(steps):
            gap = 1 / (1 + np.exp(-x @ w)) - target
            w -= 0.8 * (x.T @ (gap * n) / n.sum() + 1e-3 * w)
        weights[kind] = tuple(map(float, w))
    return SpanClassifier(weights)


def find_personal_data(df: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the spans of personal data: kind, start, end (exclusive), and whether a strict pattern found it.

    The texts are read twice, first for the corpus's votes. Without any candidate every text
    has an empty list.
    """
    model = train(vote_counts(add_candidates(df.select(F.col(f"`{text}`").alias("text")), keep_text=False)))
    found = add_candidates(df, text, into)
    kept = F.filter(into, lambda s: s["base"] | (model.probability(s) >= ACCEPTED))
    return found.withColumn(into, F.transform(kept, lambda s: F.struct(s["kind"], s["start"], s["end"], s["base"])))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping ones become one, of the first's kind."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit("").alias("text"))

    def put(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["end"].cast("int") + 1, (s["start"] - done["end"]).cast("int"))
        new = F.struct(s["end"].alias("end"), F.concat(done["text"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("text"))
        return F.when(s["start"] >= done["end"], new).otherwise(
            F.struct(F.greatest(done["end"], s["end"]).alias("end"), done["text"].alias("text")))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        ordered, start, put, lambda done: F.concat(done["text"], F.substring(text, done["end"].cast("int") + 1, 2**31 - 1))))
