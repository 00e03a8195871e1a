"""Near duplicates: an exact Jaccard join on word n-grams, filtered under several token orders.

If two sets are similar enough, then under any global order of the n-grams their first few
must have one in common. One order gives the candidates: sets that share an n-gram of their
prefixes. The prefixes under further orders must overlap too, and the sets' parity bits must
not differ in more places than similar sets can, before the whole sets are compared. Orders put n-grams from frequent cells of a count sketch last, so a passage that
many documents share hardly ever is in a prefix; within a frequency level, each order is a
different random one.

Components don't need every link, only enough of them. So first each set is compared with one
other for each shared n-gram, the one that holds it earliest. Pairs that these links join are
settled. What remains are pairs within an n-gram's group that are still in different
components; all of them are compared. No link between different components is missed, and a
group of many alike copies costs a number of comparisons in proportion to its size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import wordblocks as wb
from daybook.llm.components import connected_components, relabel, then
from daybook.llm.frames import add_from_text, stage, text_slices
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

# Cells of the count sketch, which sizes a broadcast of one byte a cell, and its blocks.
CELL_BITS = 22
_BLOCKS = 64
# Bits of the table that tells which documents' sets are needed for comparisons (8 MB).
_NEED_BITS = 26
# Parity bits of a set: each tells whether an odd number of its n-grams fall on that bit.
_PARITY_BITS = 4096
_ORDERS = 3
_LEVEL_SHIFT = np.uint64(58)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's distinct n-grams, and the texts' bounds.

    A text with fewer words than `size` has its whole word sequence as its only n-gram; one
    without words has none.
    """
    w = wb.words_of(wb.text_bytes(texts))
    grams, bounds = wb.windows(w.hash, w.bounds, size)
    counts = np.diff(w.bounds)
    at, values = [], []
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = wb.mix(whole * np.uint64(3) + w.hash[w.bounds[short] + k])
        at.append(short)
        values.append(whole)
    at, values = np.concatenate(at), np.concatenate(values)
    order = np.argsort(at)
    grams = np.insert(grams, bounds[at[order]], values[order])
    sizes = np.diff(bounds)
    sizes[at] = 1
    return wb.distinct(grams, np.concatenate([[0], np.cumsum(sizes)]))


def _set_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set. Different sets share one with a chance of 1 in 2^64 a pair."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(wb.mix(grams), dtype=np.uint64)])
    return wb.mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _cells(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _read_sets(docs: DataFrame, size: int) -> DataFrame:
    """One pass over all texts: a row for each document, and each task's sketch in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.uint32)
        names = ["id", "n", "set_key", "block", "counts"]
        for batch in batches:
            for part in text_slices(batch, "text"):
                grams, bounds = shingle_sets(part.column("text"), size)
                np.add.at(counts, _cells(grams), 1)
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(np.diff(bounds)), pa.array(_set_keys(grams, bounds)),
                    pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=names)
        for i, block in enumerate(counts.reshape(_BLOCKS, -1)):
            if block.any():
                yield pa.RecordBatch.from_arrays([
                    pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                    pa.array([i], pa.int32()), pa.array([zlib.compress(block.tobytes(), 1)])], names=names)

    return docs.mapInArrow(run, "id bigint, n bigint, set_key bigint, block int, counts binary")


def _frequency_levels(sketches: DataFrame) -> np.ndarray:
    """Log-scaled frequency of each cell, from the sketches of all tasks."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                own = np.frombuffer(zlib.decompress(counts), np.uint32)
                totals[block] = totals.get(block, 0) + own.astype(np.uint64)
        # Quarter steps of the binary logarithm fit into a byte for any 64-bit count.
        steps = {k: np.minimum(np.log2(1 + v.astype(float)) * 4, 255).astype(np.uint8) for k, v in totals.items()}
        yield pa.RecordBatch.from_arrays([
            pa.array(list(steps), pa.int32()), pa.array([zlib.compress(v.tobytes(), 1) for v in steps.values()], pa.binary())],
            names=["block", "counts"])

    summed = sketches.repartition(_BLOCKS, "block").mapInArrow(add_up, "block int, counts binary")
    steps = np.zeros((_BLOCKS, (1 << CELL_BITS) // _BLOCKS), np.uint8)
    for row in summed.collect():  # one row a block, whatever the size of the corpus
        steps[row.block] = np.frombuffer(zlib.decompress(row.counts), np.uint8)
    counts = 2.0 ** (steps.ravel() / 4) - 1
    usual = max(1.0, counts.mean())
    return np.minimum(np.log2(1 + counts / usual), 63).astype(np.uint8)


def _in_order(grams: np.ndarray, levels: np.ndarray, order: int) -> np.ndarray:
    """N-grams as numbers that sort by frequency level, then in this order's random way."""
    drawn = wb.mix(grams ^ np.uint64(0x9E3779B97F4A7C15 * order & (2**64 - 1)))
    return (levels[_cells(grams)].astype(np.uint64) << _LEVEL_SHIFT) | (drawn >> np.uint64(6))


def _prefixes(grams: np.ndarray, bounds: np.ndarray, levels: np.ndarray, order: int, percent: int) -> pa.Array:
    """The first n-grams of each set; of two sets similar enough, these have one in common."""
    ranked = _in_order(grams, levels, order).view(np.int64)
    out, lengths = [], []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        n = b - a
        keep = n - -(-percent * n // 100) + 1 if n else 0
        out.append(np.sort(ranked[a:b])[:keep])
        lengths.append(keep)
    values = np.concatenate(out) if out else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def _parities(grams: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The parity bits of each set, as 64-bit integers."""
    n = len(bounds) - 1
    bits = np.zeros(n * _PARITY_BITS, np.uint8)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    np.bitwise_xor.at(bits, owner * _PARITY_BITS + (grams % np.uint64(_PARITY_BITS)).astype(np.int64), np.uint8(1))
    words = np.packbits(bits).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * (_PARITY_BITS // 64)), pa.array(words))


def _few_differences(n_a: Column, parity_a: Column, n_b: Column, parity_b: Column, percent: int) -> Column:
    """Whether two sets may be similar enough: they differ in one n-gram or more for each unequal parity bit."""
    unequal = F.zip_with(parity_a, parity_b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    count = F.aggregate(unequal, F.lit(0), lambda total, x: total + x)
    return (100 + percent) * count <= (100 - percent) * (n_a + n_b)


def _may_link(n_a: Column, at_a: Column, n_b: Column, at_b: Column, percent: int) -> Column:
    """Length and positional filter for two sets whose first common n-gram has these places."""
    most = F.least(n_a - at_a, n_b - at_b)
    return ((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
            & ((100 + percent) * most >= percent * (n_a + n_b)))


class _Comparer:
    """Compares candidate pairs by the sets of the documents that stand for them."""

    def __init__(self, docs: DataFrame, reps: DataFrame, levels, size: int, percent: int):
        self.docs, self.reps, self.levels, self.size, self.percent = docs, reps, levels, size, percent

    def _texts(self, pairs: DataFrame) -> DataFrame:
        """The texts of the documents that stand for the sets in the pairs, and few others.

        A bit table picks them, so texts needn't be shuffled. It has at most
        2,048 rows of 4 KB, whatever the size of the corpus.
        """
        keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        place = F.pmod(F.xxhash64("id"), F.lit(1 << _NEED_BITS)) + 1  # the bitmap functions count from 1
        bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
        table = self.reps.join(keys, "set_key", "left_semi").groupBy(bucket.alias("bucket")).agg(
            F.bitmap_construct_agg(bit).alias("bits"))
        byte = F.conv(F.hex(F.substring("bits", (F.floor(F.col("bit") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        marked = self.docs.select("text", bucket.alias("bucket"), bit.alias("bit")).join(F.broadcast(table), "bucket")
        return marked.where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select("text")

    def _outlines(self, pairs: DataFrame) -> DataFrame:
        """Size, parity bits and further prefixes of the sets in the pairs."""
        levels, size, percent = self.levels, self.size, self.percent
        # Half of each n-gram's bits will do here: an accidental match only costs a comparison.
        fields = StructType([StructField("set_key", LongType()), StructField("n", LongType()), StructField("parity", ArrayType(LongType())),
                             *[StructField(f"prefix_{k}", ArrayType(IntegerType())) for k in range(1, _ORDERS)]])

        def outlines(texts: pa.Array) -> list[pa.Array]:
            grams, bounds = shingle_sets(texts, size)
            prefixes = [_prefixes(grams, bounds, levels.value, k, percent) for k in range(1, _ORDERS)]
            halves = [pa.ListArray.from_arrays(p.offsets, pa.array(p.values.to_numpy().astype(np.int32))) for p in prefixes]
            return [pa.array(_set_keys(grams, bounds)), pa.array(np.diff(bounds)), _parities(grams, bounds), *halves]

        return stage(add_from_text(self._texts(pairs), "text", fields, lambda: outlines, keep_text=False), "ngram-join")

    def _sets(self, pairs: DataFrame) -> DataFrame:
        """The whole sets in the pairs."""
        size = self.size
        fields = StructType([StructField("set_key", LongType()), StructField("grams", ArrayType(LongType()))])

        def sets(texts: pa.Array) -> list[pa.Array]:
            grams, bounds = shingle_sets(texts, size)
            return [pa.array(_set_keys(grams, bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(grams.view(np.int64)))]

        return stage(add_from_text(self._texts(pairs), "text", fields, lambda: sets, keep_text=False), "ngram-join")

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (`a`, `b`) of set keys whose similarity reaches the threshold."""
        def with_both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
            own = lambda side: sets.select(*[F.col(c).alias(side if c == "set_key" else f"{c}_{side}") for c in sets.columns])
            return pairs.join(own("a"), "a").join(own("b"), "b")

        pairs = stage(pairs, "ngram-join")
        outlines = self._outlines(pairs)
        sized = with_both(pairs, outlines.select("set_key", "n", "parity"))
        close = sized.where(_few_differences(*map(F.col, ("n_a", "parity_a", "n_b", "parity_b")), self.percent)).select("a", "b")
        close = with_both(stage(close.distinct(), "ngram-join"), outlines.drop("n", "parity"))
        for k in range(1, _ORDERS):
            close = close.where(F.arrays_overlap(f"prefix_{k}_a", f"prefix_{k}_b"))
        close = stage(close.select("a", "b").distinct(), "ngram-join")  # few are left for the whole sets
        both = with_both(close, self._sets(close))
        common, total = F.size(F.array_intersect("grams_a", "grams_b")), F.size("grams_a") + F.size("grams_b")
        return both.where(100 * common >= self.percent * (total - common)).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          size: int = 3, percent: int = 90) -> DataFrame:
    """One row for each document: its `key`, `n_shingles` and `component_id`.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. Two
    documents link when their sets of word n-grams have a Jaccard similarity of `percent` or
    more; `component_id` is the smallest key reachable by links. A null or wordless text has
    no n-grams and links with nothing. Rows that share a key count as one document that has
    all their links, and rows without a key take the smallest key of their group, or null.
    """
    docs = docs.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text"))
    read = stage(_read_sets(docs, size), "ngram-join")
    members = read.where("block IS NULL").select("id", "n", "set_key")
    levels = _frequency_levels(read.where("block IS NOT NULL").select("block", "counts"))
    sent = docs.sparkSession.sparkContext.broadcast(levels)

    fields = StructType([StructField("n", LongType()), StructField("set_key", LongType()), StructField("prefix", ArrayType(LongType()))])

    def prefixes(texts: pa.Array) -> list[pa.Array]:
        grams, bounds = shingle_sets(texts, size)
        return [pa.array(np.diff(bounds)), pa.array(_set_keys(grams, bounds)), _prefixes(grams, bounds, sent.value, 0, percent)]

    postings = stage(add_from_text(docs.select("text"), "text", fields, lambda: prefixes, keep_text=False)
                     .select("n", "set_key", F.posexplode("prefix").alias("at", "gram")), "ngram-join")
    # Most n-grams of prefixes are in one set only; drop those before anything wider is shuffled.
    met = (postings.groupBy("gram").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"))
           .where("low <> high").select("gram"))
    close = stage(postings.join(met, "gram", "left_semi").distinct(), "ngram-join")
    heads = close.groupBy("gram").agg(F.min(F.struct("at", "set_key", "n")).alias("head"))
    shared = close.join(heads, "gram")

    reps = stage(members.where("n > 0").groupBy("set_key").agg(F.min("id").alias("id")), "ngram-join")
    plausible = _may_link(F.col("n"), F.col("at"), F.col("head.n"), F.col("head.at"), percent)
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    nearest = shared.where((F.col("set_key") != F.col("head.set_key")) & plausible).select(
        *ordered("set_key", "head.set_key")).distinct()
    comparer = _Comparer(docs, reps, sent, size, percent)
    links = stage(comparer.links(nearest), "ngram-join")

    roots = connected_components(links)
    placed = (shared.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("root", F.coalesce("root", "set_key")))
    head_roots = roots.select(F.col("node").alias("head_key"), F.col("root").alias("head_root"))
    placed = stage(placed.withColumn("head_key", F.col("head.set_key")).join(head_roots, "head_key", "left")
                   .select("gram", "set_key", "n", "at", "root", "head_key",
                           F.coalesce("head_root", "head_key").alias("head_root")), "ngram-join")
    apart = placed.where("root <> head_root").alias("x")
    rest = placed.where("set_key <> head_key").alias("y")
    open_pairs = apart.join(rest, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.root") != F.col("y.root"))
                            & _may_link(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"), percent))
    more = comparer.links(open_pairs.select(*ordered("x.set_key", "y.set_key")).distinct())

    roots = then(roots, connected_components(relabel(more, roots))).withColumnRenamed("node", "set_key")
    grouped = reps.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    named = grouped.join(smallest, "root").select("set_key", "component_id")
    return (members.withColumn("set_key", F.when(F.col("n") > 0, F.col("set_key")))
            .join(named, "set_key", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
