"""Byte-level BPE in linear time: longest matches, backtracking and a compatibility memo.

A token sequence is the merge result of its text exactly if every two neighbours are: the
merges of their joined bytes give those two tokens again. So no merge loop over the text is
needed. An Aho-Corasick automaton (over bytes read as Latin-1 characters) gives the longest
token at each position; the encoder takes it if it goes with the token before, tries its
next shorter prefix otherwise, and steps back where nothing fits. Positions found to be dead
ends are never tried again, which keeps the work linear in the text.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from daybook.llm.frames import add_from_text, text_slices

# Split pattern of the vocabulary: each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries of a worker's memo tables that are kept as recent ones, and as many older ones.
MEMO_ENTRIES = 120_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a line for each token, its bytes in Base64 and its rank."""
    with open(path, "rb") as f:
        return f.read()


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class _Memo(dict):
    """Results of a function for recent keys; those not asked for in a long time are dropped."""

    def __init__(self, find: Callable):
        self.find = find
        self.older: dict = {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.find(key)
        if len(self) >= MEMO_ENTRIES:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.sizes = [len(t) for t in self.tokens]
        self._shorter = [self._longest_prefix(t) for t in self.tokens]
        self._fits = _Memo(self._fit)
        self._packed = _Memo(self._pack)

    def merge(self, text: bytes) -> list[int]:
        """The definition: join the neighbours of lowest rank until none can be joined."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best == len(self.tokens):
                break
            i = ranked.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _fit(self, pair: int) -> bool:
        """Whether two tokens, given as left * number of tokens + right, stay as they are when merged."""
        left, right = divmod(pair, len(self.tokens))
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def _longest_prefix(self, text: bytes) -> int | None:
        """The longest token that is a proper prefix of this one."""
        prefixes = (self.ranks.get(text[:n]) for n in range(len(text) - 1, 0, -1))
        return next((p for p in prefixes if p is not None), None)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        sizes, fits, shorter_than, count = self.sizes, self._fits, self._shorter, len(self.tokens)
        longest = [0] * len(piece)
        for last, token in self.automaton.iter(piece.decode("latin-1")):
            longest[last - sizes[token] + 1] = token  # later matches from here are longer
        ids: list[int] = []
        dead = bytearray(len(piece) + 1)
        at, token = 0, longest[0]
        while at < len(piece):
            end = at + sizes[token]
            if not dead[end] and (not ids or fits[ids[-1] * count + token]):
                ids.append(token)
                at = end
                token = longest[at] if at < len(piece) else 0
                continue
            shorter = shorter_than[token]
            while shorter is None:
                dead[at] = 1
                last_token = ids.pop()
                at -= sizes[last_token]
                shorter = shorter_than[last_token]
            token = shorter
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        packed = self._packed
        return b"".join([packed[p] if len(p) <= 64 else self._pack(p) for p in self.split(text)])  # long ones hardly come back

    def _pack(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def encoder_of(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> BytePairEncoder:
    """The encoder for a rank file's content; one is kept by each Python worker."""
    return BytePairEncoder(parse_ranks(rank_file), pattern)


@lru_cache(maxsize=1)
def tokens_of(rank_file: bytes) -> pa.BinaryArray:
    """The bytes of each id, null for ids that don't exist; all that decoding needs."""
    tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())


def _decoded(packed: pa.BinaryArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    """The joined tokens of each row of packed ids."""
    packed = packed.fill_null(b"")
    sizes = pc.binary_length(packed).to_numpy(zero_copy_only=False)
    if (sizes % 4).any():
        raise ValueError("packed ids take four bytes each")
    found = tokens.take(pa.array(np.frombuffer(b"".join(packed.to_pylist()), "<u4")))
    if found.null_count:
        raise KeyError("an id stands for no token")
    # The found tokens lie one after the other, so a row's text is the stretch from its first to its last one.
    starts = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False), dtype="i8")])
    rows = starts[np.concatenate([[0], np.cumsum(sizes // 4, dtype="i8")])].astype("i4")
    return pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(rows), found.buffers()[2] or pa.py_buffer(b"")])


def _binary(name: str) -> StructType:
    return StructType([StructField(name, BinaryType())])


def encode_texts(df: DataFrame, rank_file: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add each text's token ids, packed as little-endian unsigned 32-bit integers.

    A null or empty text has no ids (empty bytes). No special tokens are recognised: their
    strings are ordinary text. `rank_file` is a rank file's content, under a megabyte for
    fifty thousand tokens, which travels with the tasks.
    """
    def make():
        encode = encoder_of(rank_file).encode
        return lambda texts: [pa.array([encode(t) for t in texts.to_pylist()], pa.binary())]

    return add_from_text(df, text, _binary(into), make)


def decode_ids(df: DataFrame, rank_file: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids count as none."""
    def decode(batches):
        tokens = tokens_of(rank_file)
        for batch in batches:
            for part in text_slices(batch, "ids"):
                yield pa.RecordBatch.from_arrays([part.column("row"), _decoded(part.column("ids"), tokens)], names=["row", into])

    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns if c != into]).alias("row"),
                       F.col(f"`{ids}`").alias("ids"))
    schema = StructType([packed.schema["row"], StructField(into, BinaryType())])
    return packed.mapInArrow(decode, schema).select("row.*", into)


def id_count(ids: Column) -> Column:
    """How many ids a packed column holds."""
    return F.shiftright(F.octet_length(ids), 2).cast("bigint")
