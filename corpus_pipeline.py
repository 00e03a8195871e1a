"""Prepare a document corpus for training: filter, deduplicate, redact and pack it.

Each stage takes the documents that the one before it kept, and its result is written to the
cluster's shared folder and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import ngram_join, personal_data, queries, rule_ensemble, toxicity
from daybook.llm.frames import stage


def _whole(docs: DataFrame) -> DataFrame:
    """The text, and the other columns as a struct, so that no added column can clash with theirs."""
    return docs.select(F.struct(*_quoted(c for c in docs.columns if c != "text")).alias("doc"), "text")


def _quoted(names: Iterable[str]) -> list[str]:
    """Column names as Spark reads them when they hold dots."""
    return [f"`{name}`" for name in names]


def _kept(docs: DataFrame, judged: DataFrame, condition: Column) -> DataFrame:
    return judged.where(condition).select("doc.*", "text").select(_quoted(docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the rule ensemble takes for low quality."""
    model = queries.quality_model(docs, queries.read(spark, sf_dir, "labels"))
    judged = rule_ensemble.add_statistics(_whole(docs))
    return _kept(docs, judged, model.score() >= queries.QUALITY_THRESHOLD)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with toxic sentences."""
    model = queries.toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return _kept(docs, toxicity.score_texts(_whole(docs), model), F.col("toxicity") < queries.TOXICITY_THRESHOLD)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word n-grams, similarity 0.8.

    Rows are told apart by a number of their own, so different texts that share an id, or have
    none, all stay. Empty texts are alike with nothing.
    """
    rows = stage(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = ngram_join.near_duplicate_groups(rows.select(F.col("__row").alias("doc_id"), "text"), size=5, percent=80)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__row"))
    return rows.join(first, "__row", "left_semi").select(_quoted(docs.columns))


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = personal_data.find_personal_data(_whole(docs))
    out = found.select("doc.*", personal_data.redact(F.col("text"), F.col("spans")).alias("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(_quoted(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return queries.packed_documents(spark, sf_dir, docs)


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("personal data", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
