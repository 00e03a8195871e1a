"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (
    byte_pairs, chat, decision_list, fill_middle, license_scan, ngram_join, packing, personal_data as private,
    rule_ensemble, toxicity, turn_repair, vector_search, word_lattice,
)
from daybook.llm.samples import labelled_sample


# Documents scoring below this are taken for low quality.
QUALITY_THRESHOLD = 0.3
# Documents scoring this or more are taken for toxic.
TOXICITY_THRESHOLD = 0.5


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is set aside for testing; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> rule_ensemble.RuleEnsemble:
    sample = labelled_sample(docs, labels.where(~held_out()), "quality", rule_ensemble.SAMPLE_DOCUMENTS)
    return rule_ensemble.train(sample)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a rule ensemble trained on the labels not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = quality_model(docs, read(spark, folder, "labels"))
    scored = rule_ensemble.add_statistics(docs).withColumn("score", model.score())
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or reject every document by two fixed limits and a learned decision list."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(~held_out())
    rules = decision_list.train(labelled_sample(docs, labels, "quality", decision_list.SAMPLE_DOCUMENTS))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return decision_list.add_counts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & decision_list.accepted(rules)).alias("kept"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SentenceModel:
    return toxicity.train(labelled_sample(docs, labels.where(~held_out()), "toxic", toxicity.SAMPLE_DOCUMENTS))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity and point to its offending sentences."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read(spark, folder, "labels"))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"), "toxic_sentences")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth vector."""
    rows = read(spark, folder, "embeddings").select("vec_id", "embedding")
    found = vector_search.nearest(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word n-grams are alike by 90 percent or more."""
    return ngram_join.near_duplicate_groups(read(spark, folder, "documents"), size=3, percent=90)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode it again, and give digests of both."""
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks_path())
    docs = read(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_texts(docs, ranks).drop("text")
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id", byte_pairs.id_count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find the personal data in every document: counts and places by kind."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = private.find_personal_data(docs)
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, place), ",")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in private.KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def license_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Find license phrases and notices in every document."""
    found = license_scan.scan_licenses(read(spark, folder, "documents").select("doc_id", "text"))
    base, notices = F.transform("phrase_places", lambda p: p["label"]), F.transform("notices", lambda n: n["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.transform("phrase_places", lambda p: p["word"])
    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n["containment"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, notices)).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(best).alias("score"))


def packed_documents(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Pack every document into training sequences; one row for each piece of a document."""
    docs = read(spark, folder, "documents") if docs is None else docs
    vocabulary = packing.read_vocabulary(packing.default_vocabulary_path())
    pieces = packing.token_pieces(docs.select("doc_id", "text"), vocabulary)
    return packing.pack_pieces(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, and give digests read back from the result."""
    record = F.to_variant_object(F.struct("turn", "role", "text"))
    turns = chat.canonical_turns(rows.select("conv_id", record.alias("record")))
    done = (chat.format_conversations(turns)
            .withColumn("turns", chat.read_turns(F.col("formatted")))
            .withColumn("trained", chat.read_loss_text(F.col("formatted"), F.col("loss_spans"))))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def fill_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training, put it back, and give digests of both."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    done = fill_middle.restore_texts(fill_middle.rearrange_texts(docs, keep_text=False))
    return done.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("rearranged", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a subword model of those not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    aside = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    pieces = word_lattice.read_pieces(word_lattice.default_pieces_path())
    scored = word_lattice.score_texts(docs, ~aside, pieces)
    return scored.select("doc_id", aside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repair_digests(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair conversations given as rows by turn: faults, cost, audit and a digest of the result.

    `conversations` lists the ids to report; those without rows are empty and sound.
    """
    ordered = turn_repair.ordered_turns(rows)
    edits, summary = turn_repair.plan_repairs(ordered)
    digests = turn_repair.conversation_digests(turn_repair.repaired_turns(ordered, edits))
    out = conversations.select("conv_id")
    for part in (summary, digests):
        part = part.withColumnRenamed("conv_id", "__key")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("__key")), "left").drop("__key")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return out.select("conv_id", *[F.coalesce(F.col(c).cast("bigint"), F.lit(0)).alias(c) for c in numbers],
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
