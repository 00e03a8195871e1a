"""The corpus pipeline's stages on made-up documents with shared ids and odd column names."""

import pytest

import corpus_pipeline as cp

WORDS = ("Rivers carry silt from the hills to the plain, where farmers grow wheat and barley in long fields. "
         "Each spring the water rises and leaves new soil behind, so harvests stay good for many years.").split()


def prose(i):
    """Some words of a story, in an order of its own."""
    return " ".join(WORDS[(k * (2 * i + 1)) % len(WORDS)] for k in range(60)) + f". Story {i}."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i)) for i in range(8)] + [(1, prose(1)), (50, prose(2)), (3, prose(9)), (None, prose(10)), (None, prose(10)),
                                                (60, ""), (61, None), (62, "Write to jo@example.com or +1 (212) 555-0100.")]
    return spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "doc_id", "text", "'en' AS lang", "length(text) AS n_chars", "'x' AS `a.b`", "2 AS doc", "1.5 AS toxicity")


def test_one_of_each_group_stays(spark, docs):
    kept = cp.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sorted(map(str, texts)) == sorted(map(str, {r.text for r in docs.collect()}))
    assert {r.doc_id for r in kept.where("doc_id = 3").collect()} == {3} and kept.where("doc_id = 3").count() == 2


def test_personal_data_is_replaced(spark, docs):
    done = cp.redacted(spark, docs, "")
    assert done.columns == docs.columns and done.count() == docs.count()
    assert done.where("doc_id = 62").first().text == "Write to [EMAIL] or [PHONE]."
    assert [tuple(r) for r in done.where("doc_id < 8 AND doc_id <> 3").orderBy("doc_id", "text").collect()] == [
        tuple(r) for r in docs.where("doc_id < 8 AND doc_id <> 3").orderBy("doc_id", "text").collect()]


def test_filters_keep_their_columns_and_clean_documents(spark, docs, sf001):
    for stage in (cp.good_quality, cp.not_toxic):
        both = docs.select("doc_id", "text", "`a.b`").unionByName(
            spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 0 AS doc_id", "text", "'y' AS `a.b`"))
        kept = stage(spark, both, sf001)
        assert kept.columns == both.columns and 0 < kept.count() < both.count()
        assert stage(spark, both.limit(0), sf001).count() == 0


def test_whole_run_packs_every_token(spark, sf0001):
    packed = cp.run(spark, sf0001).collect()
    assert [name for name, _ in cp.STAGES] == ["quality classifier", "toxicity", "near duplicates", "personal data", "packing"]
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert packed and max(ends.values()) <= 2048
