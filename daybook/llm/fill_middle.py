"""Rearrange texts for training a model to fill in their middle, and put them back.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the end
behind markers. All texts of a batch are rearranged together: each byte's way from its old to
its new place is written as differences at the cuts, a running sum spreads them over the bytes,
and one scatter (or, on the way back, one gather) moves everything.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from daybook.llm.frames import add_from_text
from daybook.llm.wordblocks import NOT_SPACE

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Forms of a training text: unchanged, prefix first, or suffix first. The middle is always last.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_MARK = 3  # bytes of a marker
_FIELDS = StructType([
    StructField("n_units", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
    StructField("middle_chars", LongType()), StructField("rearranged", StringType())])


def draws(key: str | Column, seed: int = 42) -> list[Column]:
    """Four numbers below 2**32 for each key, the same in every run: parts of a hash of seed and key."""
    key = F.col(f"`{key}`") if isinstance(key, str) else key
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, and where each text begins and ends in them."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def _texts_of(raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    wide = offsets[-1] > np.iinfo(np.int32).max
    kind, width = (pa.large_string(), np.int64) if wide else (pa.string(), np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(width)), pa.py_buffer(raw)])


def _markers(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of all markers that lie within one text."""
    if len(raw) < _MARK:
        return np.zeros(0, np.int64)
    at = np.flatnonzero((raw[:-2] == ord("<")) & (raw[2:] == ord(">")) & np.isin(raw[1:-1], list(b"PSM")))
    return at[np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + _MARK - 1, "right")]


def _unit_ends(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units end: words with the white space before them, and white space that ends a text.

    Also returns the texts' bounds in the first array.
    """
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    last = np.zeros(len(raw), dtype=bool)
    last[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    inside = NOT_SPACE[raw]
    word_ends = inside & np.append(~inside[1:], True)
    ends = np.flatnonzero(word_ends | last) + 1
    return ends, np.searchsorted(ends, offsets, "right")


def _spread(size: int, starts: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Each position's shift, where row by row `shifts` holds from the place in `starts` on."""
    change = np.diff(shifts.ravel(), prepend=0)
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts.ravel(), change)
    return np.cumsum(steps[:size])


def _lengths(cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return cuts[:, 1] - cuts[:, 0], cuts[:, 2] - cuts[:, 1], cuts[:, 3] - cuts[:, 2]


def _new_starts(cuts: np.ndarray, marks: np.ndarray, suffix_first: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix of each text begin in the rearranged text."""
    prefix, _, suffix = _lengths(cuts)
    at_prefix = begin + marks + np.where(suffix_first, suffix + marks, 0)
    at_suffix = begin + marks + np.where(suffix_first, 0, prefix + marks)
    at_middle = begin + 3 * marks + prefix + suffix
    return np.stack([at_prefix, at_middle, at_suffix], axis=1)


def _rearrange(rearranged_percent: int, suffix_first_percent: int) -> Callable[..., list[pa.Array]]:
    def run(texts: pa.Array, *drawn: pa.Array) -> list[pa.Array]:
        raw, offsets = _bytes_of(texts)
        h1, h2, h3, h4 = (d.to_numpy(zero_copy_only=False).astype(np.int64) for d in drawn)
        ends, bounds = _unit_ends(raw, offsets)
        n = np.diff(bounds)
        marked = np.zeros(len(n), dtype=bool)
        marked[np.searchsorted(offsets, _markers(raw, offsets), "right") - 1] = True
        plain = (np.diff(offsets) == 0) | marked | (h3 % 100 >= rearranged_percent)
        suffix_first = ~plain & (h4 % 100 < suffix_first_percent)

        # A plain text is a prefix without markers.
        first = np.where(plain, n, np.minimum(h1 % (n + 1), h2 % (n + 1)))
        second = np.where(plain, n, np.maximum(h1 % (n + 1), h2 % (n + 1)))
        padded = np.append(ends, 0)
        place = lambda units: np.where(units == 0, offsets[:-1], padded[bounds[:-1] + units - 1])
        cuts = np.stack([offsets[:-1], place(first), place(second), offsets[1:]], axis=1)

        marks = np.where(plain, 0, _MARK)
        new_offsets = np.concatenate([[0], np.cumsum(np.diff(offsets) + 3 * marks)])
        new_starts = _new_starts(cuts, marks, suffix_first, new_offsets[:-1])
        out = np.empty(int(new_offsets[-1]), np.uint8)
        out[np.arange(len(raw)) + _spread(len(raw), cuts[:, :3], new_starts - cuts[:, :3])] = raw
        for column, marker in enumerate((PREFIX, MIDDLE, SUFFIX)):
            at = new_starts[~plain, column] - _MARK
            for i, byte in enumerate(marker.encode()):
                out[at + i] = byte

        chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        count = lambda a, b: pa.array(chars[cuts[:, b]] - chars[cuts[:, a]], mask=plain)
        form = np.where(plain, PLAIN, np.where(suffix_first, SUFFIX_FIRST, PREFIX_FIRST))
        return [pa.array(n), pa.array(form.tolist(), pa.string()), count(0, 1), count(1, 2), _texts_of(out, new_offsets)]

    return run


def _restore(texts: pa.Array, forms: pa.Array) -> list[pa.Array]:
    raw, offsets = _bytes_of(texts)
    forms = np.array(forms.to_pylist(), dtype=object)
    moved = (forms == PREFIX_FIRST) | (forms == SUFFIX_FIRST)
    at = _markers(raw, offsets)
    owner = np.searchsorted(offsets, at, "right") - 1
    at = at[moved[owner]].reshape(-1, 3)  # a rearranged text has its three markers and no others

    # First byte and length of the three parts in the rearranged text; a plain text is all prefix.
    start = np.stack([offsets[:-1], offsets[1:], offsets[1:]], axis=1)
    size = np.stack([np.diff(offsets), np.zeros(len(forms), np.int64), np.zeros(len(forms), np.int64)], axis=1)
    begin, end = at + _MARK, np.column_stack([at[:, 1:], offsets[1:][moved]])
    order = np.where((forms[moved] == SUFFIX_FIRST)[:, None], [1, 2, 0], [0, 2, 1])
    start[moved] = np.take_along_axis(begin, order, axis=1)
    size[moved] = np.take_along_axis(end - begin, order, axis=1)

    old_offsets = np.concatenate([[0], np.cumsum(size.sum(axis=1))])
    old_start = old_offsets[:-1, None] + np.cumsum(size, axis=1) - size
    total = int(old_offsets[-1])
    return [_texts_of(raw[np.arange(total) + _spread(total, old_start, start - old_start)], old_offsets)]


def rearrange_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 42,
                    rearranged_percent: int = 50, suffix_first_percent: int = 80, keep_text: bool = True) -> DataFrame:
    """Add the rearranged text of every row as `rearranged`, its `form` and where it was cut.

    Units are words with the white space before them; white space at a text's end is one more
    (`n_units`). Both cuts fall on unit borders and, like the form, depend on seed and key only,
    so rows with equal or no keys share their draws. `rearranged_percent` of all texts are
    rearranged; of these, `suffix_first_percent` put the suffix first. Empty and null
    texts, and texts that hold a marker, stay plain; plain texts have null `prefix_chars` and
    `middle_chars` (code points). Columns of the input with these names are replaced.
    """
    return add_from_text(docs, text, _FIELDS, lambda: _rearrange(rearranged_percent, suffix_first_percent), keep_text,
                         given=draws(key, seed))


def restore_texts(docs: DataFrame, text: str = "rearranged", form: str = "form", to: str = "restored") -> DataFrame:
    """Add the text as it was before `rearrange_texts`, read from the rearranged text and its form alone."""
    return add_from_text(docs, text, StructType([StructField(to, StringType())]), lambda: _restore,
                         given=[F.col(f"`{form}`")])
