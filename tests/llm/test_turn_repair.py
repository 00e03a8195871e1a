"""Repaired conversations against a search through all edits in order of cost and audit."""

import hashlib
import heapq
import random

import pytest

from daybook.llm import queries, turn_repair

SCHEMA = "conv_id bigint, turn int, role string, text string"
DIGEST = lambda text: hashlib.sha256(text.encode()).digest()


def searched(rows):
    """Faults of the rows (role, text), and cost, audit and lines of their cheapest repair."""
    seen, faults = set(), []
    for role, text in rows:
        held = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not held else "duplicate" if (role, text) in seen else
                      "truncated" if held[-1] not in ".!?" else "")
        if held:
            seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return faults, cost, audit, "\n".join(lines)
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", i, due[0], (*lines, f"{due}:")))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] else 0
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, due[0], (*lines, f"{due}:{text}")))
                if role[:1] == due[0] or (role[:1] == "s" and not last):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))


def made_up(rng, turns):
    """Made-up chat turns with every kind of fault."""
    return [(rng.choice([None, *range(turns + 1)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None]),
             rng.choice(["Yes.", "No!", "Why?", "and then", "", " \n", None, *[f"Say {k}." for k in range(9)]]))
            for _ in range(turns)]


@pytest.mark.parametrize("window", [turn_repair.WINDOW, 7])
def test_repairs_match_a_search(spark, monkeypatch, window):
    rng = random.Random(5)
    talks = {i: made_up(rng, rng.randint(1, 9)) for i in range(150)} | {None: made_up(rng, 4), 900: made_up(rng, 300)}
    if window != turn_repair.WINDOW:  # Python workers don't see the patch, so the edits are made here
        monkeypatch.setattr(turn_repair, "WINDOW", window)
    rows = spark.createDataFrame([(c, *t) for c, turns in talks.items() for t in turns], SCHEMA)
    ordered = turn_repair.ordered_turns(rows)
    audits = {}
    if window == turn_repair.WINDOW:
        got = {r.conv_id: r for r in queries.repair_digests(rows, rows.select("conv_id").distinct()).collect()}
        assert set(got) == set(talks)
    else:
        runs = turn_repair._runs(turn_repair._faults(ordered), "place", "code")
        for batch in runs.toArrow().to_batches():
            for part in turn_repair._edits(batch):
                for r in part.to_pylist():
                    audits.setdefault(r["conv_id"], {})[r["step"]] = r["edit"]
    for conv, turns in talks.items():
        turns = sorted(((t, r or " ", x or "") for t, r, x in turns),
                       key=lambda r: (r[0] is not None, r[0] or 0, r[1], DIGEST(r[2])))
        faults, cost, audit, lines = searched([t[1:] for t in turns])
        if audits:
            assert "".join(audits[conv][i] for i in range(len(audit))) == audit and len(audits[conv]) == len(audit)
            continue
        numbers = [t[0] for t in turns if t[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert tuple(got[conv]) == (conv, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost,
                                    audit, hashlib.sha256(lines.encode()).hexdigest())


def test_conversation_without_turns_is_empty(spark):
    rows = spark.createDataFrame([], SCHEMA)
    ids = spark.createDataFrame([(4,)], "conv_id bigint")
    assert tuple(queries.repair_digests(rows, ids).first()) == (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
