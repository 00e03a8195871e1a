"""Repair conversations whose turns are missing, repeated, cut off or out of turn, at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Each turn may be kept, given the other role or deleted, and empty turns may be
inserted. Costs are found from a conversation's end to its start. Where several repairs are
cheapest, the one whose audit (a letter for each edit, in order) is least is taken: all cheapest
edits form a graph, and they are ranked by their audits of length one, two, four and so on.

Turns are brought into one global order and numbered first, so a very long conversation spreads
over many tasks. Only one byte for each of its turns, as in its audit, ever comes together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.frames import stage

# Costs of the edits, and of leaving a cut-off turn in.
DELETE_COST, ROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
# Turns that are worked on at once: it bounds the memory of a Python worker.
WINDOW = 1 << 16

_SPACE = " \t\n\x0b\x0c\r"
_ROLES = "sua"                    # initials of the roles that a sound conversation has
_SOUND, _TRUNCATED, _BLANK, _DUPLICATE = range(4)
_STOP, _DELETE, _INSERT, _KEEP, _RECAST = range(5)
_LETTERS = np.array(["", "D", "I", "K", "R"], dtype=object)

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_NEXT = (2, 2, 3, 2)              # state after a turn with the role that is due
_DUE = np.array(["user", "user", "assistant", "user"], dtype=object)
_FITS = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (3, 1): 2, (2, 2): 3}  # (state, role) to state, for kept turns
_END = 16                         # code that follows each conversation's last turn


# ---------------------------------------------------------------- order and faults


def ordered_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Stage all turns with their `place` in one order: by conversation, turn (nulls first), role and text."""
    rows = turns.select(F.col(f"`{key}`").alias("conv_id"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "digest")]
    spread = rows.withColumn("row", F.monotonically_increasing_id())  # parts equal rows, if there are very many
    placed = spread.repartitionByRange(*order, "row").sortWithinPartitions(*order)
    return stage(placed.drop("row").withColumn("place", F.monotonically_increasing_id()), "ordered_turns")


def _faults(ordered: DataFrame) -> DataFrame:
    """The first fault of every turn: blank, a repeat of an earlier turn's role and text, or cut off."""
    trimmed = F.rtrim(F.col("text"), F.lit(_SPACE))
    light = ordered.select("conv_id", "place", "role", "digest", (trimmed == "").alias("blank"),
                           (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    first = light.where("NOT blank").groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    marked = light.join(first.select("place", F.lit(True).alias("first")), "place", "left")
    fault = F.when(F.col("blank"), _BLANK).when(F.col("first").isNull(), _DUPLICATE).when(F.col("cut"), _TRUNCATED)
    role = F.when(F.substring("role", 1, 1).isin(*_ROLES), F.instr(F.lit(_ROLES), F.substring("role", 1, 1)) - 1)
    code = F.coalesce(role, F.lit(3)) * 4 + fault.otherwise(_SOUND)
    return marked.select("conv_id", "place", F.char(code + ord("a")).alias("code"))


def _runs(rows: DataFrame, place: str, letter: str) -> DataFrame:
    """One row for each conversation: its `runs` of letters in order, each with the place it starts at.

    Up to 4096 letters are joined before any conversation comes together.
    """
    part = rows.groupBy("conv_id", F.shiftright(place, 12).alias("part")).agg(
        F.min(place).alias("start"), F.array_sort(F.collect_list(F.struct(place, letter))).alias("found"))
    joined = F.array_join(F.transform("found", lambda x: x[letter]), "")
    return part.select("conv_id", F.struct("start", joined.alias("letters")).alias("run")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("run")).alias("runs"))


def _text_of(runs: Column) -> Column:
    return F.array_join(F.transform(runs, lambda r: r["letters"]), "")


# ---------------------------------------------------------------- cheapest edits


@cache
def _before(code: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], np.ndarray]:
    """Costs from before a turn to the end in each state, less the least, and the edits that reach them.

    `after` holds the costs from behind the turn. Edits are given by state and kind: the state
    that follows, plus 4 if the turn is used up, or -1 if the edit isn't cheapest.
    """
    role, fault = divmod(code, 4)
    options: list[dict[int, tuple[int, int]]] = []
    for state in range(4):
        found = {}
        if code == _END:
            if state in (0, 3):
                found[_STOP] = (0, state)
        else:
            found[_DELETE] = (DELETE_COST + after[state], state + 4)
            if fault in (_SOUND, _TRUNCATED):
                extra = TRUNCATED_COST if fault == _TRUNCATED else 0
                due = _NEXT[state]
                found[_RECAST] = (ROLE_COST + extra + after[due], due + 4)
                if (state, role) in _FITS:
                    to = _FITS[state, role]
                    found[_KEEP] = (extra + after[to], to + 4)
        options.append(found)
    far = 1 << 30
    cost = [min((c for c, _ in found.values()), default=far) for found in options]
    for _ in range(3):  # no cheapest repair inserts more turns in a row
        cost = [min(cost[s], INSERT_COST + cost[_NEXT[s]]) for s in range(4)]
    edits = np.full((4, 5), -1, np.int8)
    for state, found in enumerate(options):
        found[_INSERT] = (INSERT_COST + cost[_NEXT[state]], _NEXT[state])
        for kind, (c, to) in found.items():
            if c == cost[state]:
                edits[state, kind] = to
    return tuple(c - min(cost) for c in cost), edits


def _cheapest(codes: np.ndarray) -> np.ndarray:
    """The cheapest edits at every turn, for conversations in a row that each close with the end code."""
    known: dict[tuple, int] = {}
    tables, which, after = [], [0] * len(codes), (0, 0, 0, 0)
    for i, code in zip(range(len(codes) - 1, -1, -1), codes[::-1].tolist()):
        pair = (code, after if code != _END else ())
        if pair not in known:
            known[pair] = len(tables)
            tables.append(_before(*pair))
        which[i] = known[pair]
        after = tables[which[i]][0]
    return np.stack([edits for _, edits in tables])[which] if tables else np.zeros((0, 4, 5), np.int8)


def _least_path(edits: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The edits with the least audit from each start (turn * 4 + state): turn, state, kind and step.

    The edits are the nodes ranked here. Each points to the least edit that can follow it. Ranks
    of twice the length come from pairs of ranks, and pointers of twice the reach from pointers to
    pointers. Edits from one state differ in their letters, so ties never hide a better path.
    """
    behind = np.full((1, 4, 5), -1, np.int8)
    behind[0, :, _STOP] = range(4)  # paths end where the window does
    turn, state, kind = np.nonzero(np.concatenate([edits, behind]) >= 0)
    to = np.concatenate([edits, behind])[turn, state, kind].astype(np.int64)
    source, target = turn * 4 + state, (turn + to // 4) * 4 + to % 4

    def least(rank: np.ndarray) -> np.ndarray:
        order = np.lexsort((rank, source))
        return order[np.searchsorted(source[order], np.arange(4 * len(edits) + 4))]

    rank = kind
    reach = [least(rank)[target]]
    while (kind[reach[-1]] != _STOP).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[reach[-1]], return_inverse=True)[1]
        reach.append(reach[-1][reach[-1]])
    step = np.full(len(kind), -1)
    found = least(rank)[starts]
    step[found] = 0
    for power in range(len(reach) - 1, -1, -1):
        further = reach[power][found]
        new = step[further] < 0
        step[further[new]] = step[found[new]] + (1 << power)
        found = np.concatenate([found, further[new]])
    found = np.sort(found[(kind[found] != _STOP)])
    found = found[np.lexsort((step[found], turn[found]))]
    return turn[found], state[found], kind[found], step[found]


def _edits(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The repairs of a batch of conversations, window by window."""
    codes, places, owner = [], [], []
    for i, runs in enumerate(batch.column("runs").to_pylist()):
        for run in runs:
            codes.append(np.frombuffer(run["letters"].encode(), np.uint8) - ord("a"))
            places.append(np.arange(run["start"], run["start"] + len(codes[-1])))
        codes.append(np.array([_END], np.uint8))
        places.append(np.array([-1]))
        owner.append(np.full(sum(len(r["letters"]) for r in runs) + 1, i))
    codes, places, owner = np.concatenate(codes), np.concatenate(places), np.concatenate(owner)
    cheapest = _cheapest(codes)
    first = np.append(True, owner[1:] != owner[:-1])
    state, steps = 0, 0  # of the conversation that goes on from the last window
    for low in range(0, len(codes), WINDOW):
        high = min(low + WINDOW, len(codes))
        starts = np.flatnonzero(first[low:high]) * 4
        if not first[low]:
            starts = np.append(state, starts)
        turn, at, kind, step = _least_path(cheapest[low:high], starts)
        turn = turn + low
        if not first[low]:
            step = step + np.where(owner[turn] == owner[low], steps, 0)
        if high < len(codes) and not first[high]:
            state, steps = int(cheapest[turn[-1], at[-1], kind[-1]]) % 4, int(step[-1]) + 1
        truncated = (codes[turn] % 4 == _TRUNCATED) & (codes[turn] != _END)
        cost = np.array([0, DELETE_COST, INSERT_COST, 0, ROLE_COST])[kind] + np.where(
            truncated & (kind >= _KEEP), TRUNCATED_COST, 0)
        yield pa.RecordBatch.from_arrays([
            batch.column("conv_id").take(pa.array(owner[turn])), pa.array(step), pa.array(_LETTERS[kind], pa.string()),
            pa.array(places[turn], mask=kind == _INSERT),
            pa.array(_DUE[at], pa.string(), mask=(kind == _KEEP) | (kind == _DELETE)), pa.array(cost)],
            names=["conv_id", "step", "edit", "place", "new_role", "cost"])


# ---------------------------------------------------------------- results


def plan_repairs(ordered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged edits of all conversations, and one summary row for each conversation.

    Edits have `conv_id`, `step` (from 0), `edit` (Keep, Recast, Delete or Insert by its initial),
    the `place` of the turn, `new_role` and `cost`. Summaries have `gaps` (missing turn numbers),
    the turns whose first fault is `blank`, `duplicate` or `truncated`, `illegal` (neighbours whose
    roles can't follow each other), `cost` and `audit`.
    """
    runs = stage(_runs(_faults(ordered), "place", "code"), "turn_codes")
    conv = ordered.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _edits(batch)

    edits = stage(runs.mapInArrow(
        repair, f"conv_id {conv}, step bigint, edit string, place bigint, new_role string, cost bigint"), "turn_edits")

    codes = _text_of(F.col("runs"))
    having = lambda fault: F.regexp_count("codes", F.lit("[" + "".join(chr(ord("a") + 4 * r + fault) for r in range(4)) + "]"))
    legal = F.regexp_count("codes", F.lit("(?=[a-d][e-h]|[e-h][i-l]|[i-l][e-h])"))
    faults = runs.select("conv_id", codes.alias("codes")).select(
        "conv_id", having(_BLANK).alias("blank"), having(_DUPLICATE).alias("duplicate"),
        having(_TRUNCATED).alias("truncated"), (F.length("codes") - 1 - legal).alias("illegal"))
    numbers = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    audits = _runs(edits, "step", "edit").select("conv_id", _text_of(F.col("runs")).alias("audit"))
    costs = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"))
    summary = numbers
    for part in (faults, costs, audits):
        part = part.withColumnRenamed("conv_id", "__key")
        summary = summary.join(part, F.col("conv_id").eqNullSafe(F.col("__key")), "left").drop("__key")
    return edits, summary


def repaired_turns(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: `conv_id`, `step` (ascending, with gaps), `role` and `text`."""
    used = edits.where("edit IN ('K', 'R')").select("place", "step", "new_role")
    kept = ordered.join(used, "place").select("conv_id", "step", F.coalesce("new_role", "role").alias("role"), "text")
    return kept.unionByName(edits.where("edit = 'I'").select(
        "conv_id", "step", F.col("new_role").alias("role"), F.lit("").alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines in order, read as a stream, whatever its length."""
    lines = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    conv = lines.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for key, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if current is None or current[0] != key:
                    done.append(current)
                    current = (key, hashlib.sha256(line.as_buffer()))
                else:
                    current[1].update(b"\n")
                    current[1].update(line.as_buffer())
            yield result([c for c in done if c], batch.schema.field("conv_id").type)
        if current:
            yield result([current], batch.schema.field("conv_id").type)

    def result(done: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], key_type),
                                           pa.array([h.hexdigest() for _, h in done], pa.string())], names=["conv_id", "sha256"])

    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(
        digest, f"conv_id {conv}, sha256 string")
