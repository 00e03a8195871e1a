"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to `limit` labelled documents as rows of `key`, `text` and `label` (0 or 1).

    The documents with the smallest key hashes are taken, so the choice is the same in every
    run and doesn't depend on how rows are ordered. Rows without key or label are left out;
    a key labelled more than once counts as 1 if any of its labels does. Of the rows that
    share a key, one is used.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("__key")).agg(F.max(label).cast("int").alias("__label"))
              .orderBy(F.xxhash64("__key"), "__key").limit(limit))
    found = docs.select(F.col(key), F.col(text)).join(F.broadcast(chosen), F.col(key) == F.col("__key"))
    return (found.groupBy(key).agg(F.max(F.struct(F.coalesce(F.col(text), F.lit("")).alias("text"), "__label")).alias("x"))
            .select(key, F.col("x.text").alias(text), F.col("x.__label").alias(label)))
