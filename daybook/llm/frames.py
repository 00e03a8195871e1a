"""Small helpers shared by the corpus operators: adding Python-made columns, staging tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from daybook.session import new_run_dir

# Bytes of text handed to one vectorised step. It bounds the working memory of a Python
# worker at some tens of times this figure; only a single longer text exceeds it.
SLICE_BYTES = 1 << 19

_ROW, _TEXT, _GIVEN = "__row", "__text", "__given"


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about `limit` bytes together."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    first, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > first and held + size > limit:
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += size
    if batch.num_rows > first:
        yield batch.slice(first)
    pa.default_memory_pool().release_unused()  # idle workers would hold it beside the executor's heap


def add_from_text(df: DataFrame, text: str, fields: StructType,
                  make: Callable[[], Callable[..., list[pa.Array]]], keep_text: bool = True,
                  given: Sequence[Column] = ()) -> DataFrame:
    """Add columns that a Python function derives from the text column.

    `make` runs once in each task and returns the function, which gets the texts of some
    rows (nulls as empty), then the `given` columns, and returns one array per field. The other input columns pass
    through as one struct, so their names can't clash with those used here. Leave out the
    text with `keep_text=False` where it isn't needed again: it is most of what travels.
    """
    kept = [c for c in df.columns if c not in fields.fieldNames() and (keep_text or c != text)]
    beside = [c for c in kept if c != text]
    row = F.struct(*[F.col(f"`{c}`") for c in beside]) if beside else F.lit(0)
    extra = [f"{_GIVEN}{i}" for i in range(len(given))]
    packed = df.select(row.alias(_ROW), F.col(f"`{text}`").alias(_TEXT), *[c.alias(n) for c, n in zip(given, extra)])
    passed = [_ROW, _TEXT] if text in kept else [_ROW]
    types = [to_arrow_type(f.dataType) for f in fields.fields]
    names = [*passed, *fields.fieldNames()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        derive = make()
        for batch in batches:
            for part in text_slices(batch, _TEXT):
                texts = part.column(_TEXT)
                made = derive(texts.fill_null("") if texts.null_count else texts, *[part.column(n) for n in extra])
                made = [a if a.type == t else a.cast(t) for a, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in passed], *made], names=names)

    schema = StructType([*[packed.schema[c] for c in passed], *[StructField(f.name, f.dataType) for f in fields.fields]])
    out = packed.mapInArrow(run, schema)
    return out.select(*[(F.col(_TEXT) if c == text else F.col(f"{_ROW}.`{c}`")).alias(c) for c in kept],
                      *[F.col(f"`{n}`") for n in fields.fieldNames()])


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the lineage: losing an executor later costs a read, not the work before.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
