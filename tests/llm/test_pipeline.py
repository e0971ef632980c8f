"""The stages in turn, and on tables with odd rows."""

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_its_decisions(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf001).toPandas(), docs.schema)
        assert docs.columns == columns
        after = docs.count()
        assert 0.5 * before < after <= before, name
        before = after
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert last.filter("lossless").count() == before


def test_stages_take_nulls_repeats_and_empty_tables(spark, sf001):
    # Made up for the test.
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text, None, "s", 1), (1, text, None, "s", 1), (2, None, None, None, None), (3, "", "en", "s", 0), (None, text + " x", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, sf001).collect()


def test_one_row_of_each_group_stays_whatever_its_id(spark, sf001):
    # Made up for the test.
    text, other, third = (" ".join(f"{name}{i}" for i in range(80)) for name in ("word", "other", "third"))
    rows = [(None, text + " x"), (5, text), (5, text), (4, text + " y"), (None, other), (None, third), (None, third), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, docs, sf001)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(4, text + " y"), (None, other), (None, third), (5, None), (6, "")], key=str)
