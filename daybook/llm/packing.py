"""Packing tokenised documents into training sequences of a fixed length.

Best-fit decreasing: pieces are placed from the longest to the shortest, each into the open
sequence with the least room that still takes it. A segment tree over the possible amounts
of room finds that sequence in logarithmic time. Pieces are dealt at random over groups of
bounded size that are packed side by side; a group wastes at most the unfilled ends of its
last few sequences, which is next to nothing against its tens of thousands of pieces.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from daybook.llm.byte_pairs import SPLIT_PATTERN
from daybook.llm.frames import add_from_text, stage

SEQUENCE_LENGTH = 2048
# Pieces that one task packs together. It bounds a task's memory to a few megabytes.
GROUP_PIECES = 50_000

_PIECE = StructType([
    StructField("piece", IntegerType()), StructField("start", LongType()),
    StructField("length", LongType()), StructField("ids", BinaryType()),
])


def read_vocabulary(path: str) -> str:
    """The content of a `tokenizers` JSON file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def encoding_of(vocabulary: str) -> tiktoken.Encoding:
    """A fast encoder for a byte-level BPE vocabulary in the `tokenizers` JSON format.

    Such files write bytes as printable characters: those that are printable in Latin-1 as
    they are, the others as the characters from U+0100 on, in order. Ids must follow the
    order of the merges, as they do for trained vocabularies; then ids serve as ranks.
    """
    model = json.loads(vocabulary)["model"]
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"][a + b] for a, b in pairs]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow the order of its merges")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()
             if all(c in byte_of for c in token)}
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut(total: int, length: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document of `total` tokens.

    Only the first piece can be shorter than a sequence, so every other one fills its own.
    """
    first = total - (total - 1) // length * length
    starts = [0, *range(first, total, length)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], total])]


def token_pieces(df: DataFrame, vocabulary: str, text: str = "text", end_id: int = 0,
                 length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row for each piece of each document: `piece`, `start`, `length` and packed `ids`.

    A document is its text's ids followed by `end_id`; a null or empty text is that id alone.
    Ids are packed as little-endian unsigned 32-bit integers.
    """
    field = StructType([StructField("__pieces", ArrayType(_PIECE))])

    def make():
        encode = encoding_of(vocabulary).encode_to_numpy
        end = np.array([end_id], "<u4")

        def pieces(texts: pa.Array) -> list[pa.Array]:
            out = []
            for t in texts.to_pylist():
                ids = np.concatenate([encode(t, disallowed_special=()).astype("<u4"), end])
                out.append([{"piece": i, "start": a, "length": n, "ids": ids[a:a + n].tobytes()}
                            for i, (a, n) in enumerate(cut(len(ids), length))])
            return [pa.array(out, pa.list_(pa.struct([
                ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])))]

        return pieces

    made = add_from_text(df, text, field, make)
    kept = [F.col(f"`{c}`") for c in made.columns if c not in ("__pieces", *_PIECE.fieldNames())]
    return made.select(*kept, F.inline("__pieces"))


class RoomTree:
    """Open bins by their remaining room, as a segment tree over the amounts of room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_: int, room: int) -> None:
        self.bins[room].append(bin_)
        node = room + self.leaves
        while node:
            self.count[node] += 1
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room that takes `size`, and its room."""
        node, count = size + self.leaves, self.count
        while not count[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not count[node]:
                node += 1
        room = node - self.leaves
        while node:
            count[node] -= 1
            node >>= 1
        return self.bins[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and the item's place in it."""
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    tree, opened = RoomTree(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = tree.take_tightest(size) if size < capacity else None
        if found is None:
            found, opened = (opened, capacity), opened + 1
        bins[i], room = found
        offsets[i] = capacity - room
        if room > size:
            tree.add(found[0], room - size)
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, size: str = "length") -> DataFrame:
    """Add `sequence_id` and `offset`, the place of each piece in a training sequence.

    No sequence holds more than `capacity`, and each is filled from 0 without gaps. Sizes
    must lie between 1 and `capacity`. The pieces are staged once in the shared folder, so
    leave out columns that needn't travel, such as the ids.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    # The staged row number deals repeated rows over all groups, the same way in every retry.
    staged = stage(pieces.withColumn("__row", F.monotonically_increasing_id()), "packing")
    groups = max(1, -(-staged.count() // GROUP_PIECES))
    dealt = staged.withColumn("__group", F.pmod(F.xxhash64("__row"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("__row")
        bins, offsets = best_fit_decreasing(table[size].to_numpy(), capacity)
        first = table["__group"][0].as_py() << 32
        return (table.select(names).append_column("sequence_id", pa.array(bins + first))
                .append_column("offset", pa.array(offsets)))

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.groupBy("__group").applyInArrow(pack, schema)
