"""The corpus pipeline from documents to shards."""

import random

import corpus_pipeline
from tests.conftest import tables_dir


def test_every_stage_does_its_work(spark):
    folder = tables_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns, name
        assert kept.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        if name != "source mixing":
            assert before / 2 < kept.count() < docs.count(), name
        docs = kept
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_rows_with_missing_or_repeated_ids(spark):
    folder = tables_dir("sf0.001")
    schema = "doc_id long, text string, lang string, source string"
    rng = random.Random(4)
    one, two, three, clean = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(4))
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first().text

    def kept(stage, rows):
        docs = spark.createDataFrame([(i, text, "en", "s") for i, text in rows], schema)
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, folder).collect()), key=str)

    rows = [(None, one), (None, one), (7, one), (5, two), (5, two), (6, three), (6, clean), (None, three), (3, clean), (None, None)]
    assert kept(corpus_pipeline.keep_one_of_each_group, rows) == sorted(
        [(7, one), (5, two), (6, three), (3, clean), (None, None)], key=str)
    rows = [(None, leak), (None, clean), (5, leak), (5, clean), (6, one)]
    assert kept(corpus_pipeline.drop_benchmark_passages, rows) == sorted([(None, clean), (5, clean), (6, one)], key=str)

    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    passed = corpus_pipeline.saved(corpus_pipeline.keep_good_text(spark, docs, folder), "passed")
    good = passed.orderBy("doc_id").first()
    junk = docs.join(passed, "doc_id", "left_anti").orderBy("doc_id").first()
    more = spark.createDataFrame([(None, junk.text, junk.lang, "s"), (junk.doc_id, good.text, good.lang, "s")], schema)
    again = corpus_pipeline.keep_good_text(spark, docs.union(more), folder).where("source = 's'")
    assert [(r.doc_id, r.text) for r in again.collect()] == [(junk.doc_id, good.text)]


def test_mixing_tells_rows_apart(spark):
    # invented texts of ten words; no row has an id, and one column is named like the operator's own
    docs = spark.createDataFrame([(None, f"{source} {i} " + "w " * 8, "en", source, 1.0) for source in "abc" for i in range(200)],
                                 "doc_id long, text string, lang string, source string, finish double")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {r.source: r["count"] for r in mixed.groupBy("source").count().collect()} == {"a": 100, "b": 200, "c": 300}


def test_stages_take_empty_tables_and_very_long_texts(spark):
    folder = tables_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rng = random.Random(9)
    long_text = " ".join(f"w{rng.randrange(10**5)}" for _ in range(200_000))
    long = spark.createDataFrame([(10**9, long_text)], "doc_id long, text string").selectExpr(
        *["doc_id" if c == "doc_id" else "text" if c == "text" else f"cast(null as {t}) {c}" for c, t in docs.dtypes])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        assert stage(spark, long, folder).count() > 0 or name == "quality classifier", name
