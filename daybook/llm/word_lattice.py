"""Log probabilities of texts under a subword model, summed over all ways to cut words into pieces.

The pieces are those of an existing tokenizer; their probabilities are learned here from the words
of the training documents. A word's probability is the sum over all its segmentations, found by a
forward recursion in log space, and a text's is the product over its words and one end mark.

Words are worked on once each, not once per place. Texts are staged in blocks, each with a list of
its distinct words, and only those lists meet the corpus-wide table of words. So a word that stands
in every document gives one row per block, and no table has to fit on one machine.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from daybook.llm.frames import stage, text_slices

# Bytes of text in one block, if it holds several texts. Larger blocks repeat fewer words.
BLOCK_BYTES = 1 << 22
# Rounds of expectation-maximisation over all training words.
ROUNDS = 1

WORD_START = "▁"  # how the vocabulary writes the start of a word
_END = "</s>"
_LOG10 = math.log(10)

_SCORES = StructType().add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long").add(
    "base_score", "double").add("score", "double")


def default_pieces_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")


class Pieces(NamedTuple):
    """A vocabulary with natural log probabilities; single bytes stand for unlisted characters."""

    index: dict[str, int]
    log_p: np.ndarray

    def scores(self) -> dict[str, float | None]:
        """The score of every piece, and None for a start of a piece that is none itself."""
        out = {p[:n]: None for p in self.index for n in range(1, len(p))}
        out.update(zip(self.index, self.log_p.tolist(), strict=True))
        return out


def read_pieces(path: str) -> Pieces:
    """A sentencepiece vocabulary, with probabilities that fall with the rank its scores give (Zipf's law)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    index = {model.id_to_piece(i): i for i in range(size)}
    weight = np.array([1 / (10 + min(-model.get_score(i), size)) for i in range(size)])
    return Pieces(index, np.log(weight / weight.sum()))


def _spelled(character: str) -> list[str]:
    return [f"<0x{b:02X}>" for b in character.encode()]


class Lattice:
    """Segmentations of single words; works in log space, so long words don't underflow."""

    def __init__(self, pieces: Pieces):
        self.index, self.scores = pieces.index, pieces.scores()

    def _forward(self, text: str, arcs: list[tuple[int, int, float]] | None = None) -> list[float | None]:
        """For each place, the log probability of all ways to get there; notes the pieces used in `arcs`."""
        reached: list[float | None] = [0.0, *[None] * len(text)]
        find, exp, log1p = self.scores.get, math.exp, math.log1p
        for i, character in enumerate(text):
            if find(character) is None:  # it is no piece itself, so it is spelled in bytes
                self.scores[character] = sum(self.scores[b] for b in _spelled(character))
            so_far = reached[i]
            for j in range(i + 1, len(text) + 1):
                score = find(text[i:j], 0)
                if score is None:
                    continue
                if score == 0:  # no piece starts like this
                    break
                if arcs is not None:
                    arcs.append((i, j, score))
                a, b = so_far + score, reached[j]
                reached[j] = a if b is None else a + log1p(exp(b - a)) if a > b else b + log1p(exp(a - b))
        return reached

    def log_probability(self, word: str) -> float:
        """Natural log of the summed probability of all segmentations."""
        return self._forward(WORD_START + word)[-1]

    def expected(self, word: str, times: float, counts: np.ndarray | list[float]) -> None:
        """Add to `counts` how often each piece is expected in the word, weighing all segmentations."""
        text, arcs = WORD_START + word, []
        reached = self._forward(text, arcs)
        # Going back over the pieces, `share` holds how many of the segmentations pass a place.
        share = [0.0] * len(text) + [times]
        for i, j, score in reversed(arcs):
            if share[j]:
                part = share[j] * math.exp(reached[i] + score - reached[j])
                share[i] += part
                piece = self.index.get(text[i:j])
                if piece is not None:
                    counts[piece] += part
                else:
                    for byte in _spelled(text[i]):
                        counts[self.index[byte]] += part


# ---------------------------------------------------------------- blocks of texts


def _packed(codes: np.ndarray) -> bytes:
    """Codes as compressed bytes, equal places of all codes side by side; most high bytes are 0."""
    return pa.compress(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: pa.Buffer, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd"), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _block(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = part.column("text")
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("") if texts.null_count else texts))
    flat, bounds = words.flatten(), words.offsets.to_numpy() - words.offsets[0].as_py()
    real = pc.greater(pc.binary_length(flat), 0)  # white space at the ends of a text gives empty words
    bounds = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[bounds]
    coded = flat.filter(real).dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int32)
    training = part.column("training").to_numpy(zero_copy_only=False)
    learned = np.bincount(codes[np.repeat(training, np.diff(bounds))], minlength=len(coded.dictionary))
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_arrays(
        [one(part.column("row")), pa.array([_packed(codes)], pa.binary()),
         one(pa.array(np.diff(bounds))), one(coded.dictionary), one(pa.array(learned.astype(np.int64))),
         pa.array([int(training.sum())])],
        names=["rows", "codes", "sizes", "words", "learned", "learned_texts"])


def text_blocks(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Stage texts in blocks: their other columns, their words as codes, and a list of the distinct words.

    Words are runs without ASCII white space, A-Z in lower case. `learned` counts each word in the
    block's training documents.
    """
    beside = [F.col(f"`{c}`") for c in docs.columns if c != text]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *beside).alias("row"), F.col(f"`{text}`").alias("text"),
                         F.coalesce(training, F.lit(False)).alias("training"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", BLOCK_BYTES):
                yield _block(part)

    schema = StructType().add("rows", ArrayType(packed.schema["row"].dataType)).add("codes", "binary").add(
        "sizes", ArrayType(LongType())).add("words", ArrayType(StringType())).add("learned", ArrayType(LongType())).add(
        "learned_texts", LongType())
    return stage(packed.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id()), "text_blocks")


# ---------------------------------------------------------------- training and scoring


class WordModel(NamedTuple):
    """What was learned from the training texts; the end of a text counts as one more word."""

    words: DataFrame      # every distinct word and how often the training texts hold it
    texts: int            # training texts
    tokens: int           # their words and ends
    distinct: int         # distinct ones among these
    pieces: Pieces


def train(blocks: DataFrame, pieces: Pieces, rounds: int = ROUNDS) -> WordModel:
    """Count the words of all blocks and fit the pieces' probabilities to the training texts.

    Each round shares out every distinct training word, times its count, over its segmentations. A
    piece gets its expected count and, so that none becomes impossible, its earlier probability
    times the number of pieces. Only one sum for each piece reaches the driver.
    """
    listed = blocks.select(F.inline(F.arrays_zip("words", "learned"))).toDF("word", "learned")
    # Cutting words into pieces takes long for their few bytes, so they are kept in many files.
    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = stage(listed.groupBy("word").agg(F.sum("learned").alias("learned")).repartition(parts), "text_words")
    texts = blocks.agg(F.sum("learned_texts")).first()[0] or 0
    total, distinct = words.agg(F.sum("learned"), F.count_if(F.col("learned") > 0)).first()
    for _ in range(rounds):
        counts = np.zeros(len(pieces.log_p))
        for piece, expected in _expected_counts(words.where("learned > 0"), pieces).collect():
            counts[piece] = expected
        counts[pieces.index[_END]] = texts
        counts += np.exp(pieces.log_p) * len(counts)
        pieces = Pieces(pieces.index, np.log(counts / counts.sum()))
    return WordModel(words, texts, (total or 0) + texts, distinct + (texts > 0), pieces)


def _expected_counts(words: DataFrame, pieces: Pieces) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, counts = Lattice(pieces), [0.0] * len(pieces.log_p)
        for batch in batches:
            for word, times in zip(batch.column("word").to_pylist(), batch.column("learned").to_pylist()):
                lattice.expected(word, float(times), counts)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.array(counts)[found])], names=["piece", "expected"])

    return words.mapInArrow(run, "piece bigint, expected double").groupBy("piece").agg(F.sum("expected"))


def _word_scores(words: DataFrame, pieces: Pieces) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        for batch in batches:
            scores = [lattice.log_probability(w) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "log_p"])

    return words.mapInArrow(run, "word string, learned bigint, log_p double")


def score_blocks(blocks: DataFrame, model: WordModel) -> DataFrame:
    """The texts' other columns with `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    Scores are log10 probabilities. `score` sums over all segmentations of each word. `base_score`
    takes whole words instead, with one added to each count and to that of a word never seen.
    Both end with the end of the text, which counts as a token. An empty text has only that one.
    """
    listed = blocks.select("block", F.posexplode(F.col("words")).alias("code", "word"))
    # Lists of one aggregate are in the same order; three of them take half the room of a list of structs.
    found = listed.join(_word_scores(model.words, model.pieces), "word").groupBy("block").agg(
        *[F.collect_list(c).alias(c) for c in ("code", "learned", "log_p")])
    joined = blocks.select("block", "rows", "codes", "sizes").join(found, "block", "left").drop("block")
    end = float(model.pieces.log_p[model.pieces.index[_END]])
    texts, tokens, room = model.texts, model.tokens, model.tokens + model.distinct + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield score_one(batch.slice(i, 1))

    def score_one(block: pa.RecordBatch) -> pa.RecordBatch:
        sizes = block.column("sizes").flatten().to_numpy()
        codes = _unpacked(block.column("codes")[0].as_buffer(), int(sizes.sum()))
        code, *values = (block.column(c).flatten().to_numpy() for c in ("code", "learned", "log_p"))
        learned, log_p = np.zeros(len(code)), np.zeros(len(code))
        learned[code], log_p[code] = values
        owner = np.repeat(np.arange(len(sizes)), sizes)
        total = lambda values: np.bincount(owner, values[codes], minlength=len(sizes))
        known = total(learned > 0).astype(np.int64) + (texts > 0)
        base = total(np.log10((learned + 1) / room)) + math.log10((texts + 1) / room)
        return pa.RecordBatch.from_arrays(
            [block.column("rows").flatten(), pa.array(sizes + 1), pa.array(known), pa.array(np.full(len(sizes), tokens)),
             pa.array(base), pa.array((total(log_p) + end) / _LOG10)],
            names=["row", *_SCORES.names])

    rows = blocks.schema["rows"].dataType.elementType
    kept = [F.col(f"row.`{c}`") for c in rows.names[1:] if c not in _SCORES.names]
    schema = StructType().add("row", rows)
    for field in _SCORES.fields:
        schema = schema.add(field)
    return joined.mapInArrow(run, schema).select(*kept, *_SCORES.names)


def score_texts(docs: DataFrame, training: Column, pieces: Pieces, text: str = "text") -> DataFrame:
    """Learn from the rows that `training` marks and score all rows; see `train` and `score_blocks`."""
    blocks = text_blocks(docs, training, text)
    return score_blocks(blocks, train(blocks, pieces))
