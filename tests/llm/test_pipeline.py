"""The corpus pipeline acts on bad documents, keeps the others whole and leaves all other columns alone."""

from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the operators use for columns of their own.
CLASHES = ["digest", "marks", "spans", "terms", "found", "size", "taken", "row", "toxicity", "document", "items", "part", "component"]


def test_every_stage_acts_and_keeps_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns({name: F.concat(F.lit("own "), "doc_id") for name in CLASHES})
    # made-up documents for the stages to act on: a copy, a benchmark passage, private data
    copied, item = docs.where("length(text) > 2000").orderBy("doc_id").first(), spark.read.parquet(f"{odd}/benchmark.parquet").where("length(text) > 200").first()
    planted = {-1: copied.text, -2: f"before {item.text} after", -3: "Write to jane.roe@corp.test or +49 30 1234 5678 today"}
    rows = [tuple(text if name == "text" else "en" if name == "lang" else copied.source if name == "source" else doc_id if name == "doc_id"
                  else len(text) if name == "n_chars" else f"own {doc_id}" for name in docs.columns) for doc_id, text in planted.items()]
    docs = corpus_pipeline.saved(docs.unionByName(spark.createDataFrame(rows, docs.schema)), "planted")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.saved(stage(spark, docs, odd), "stage")
        assert kept.columns == docs.columns, name
        assert 0.8 * docs.count() < kept.count() <= docs.count(), name
        assert kept.where(" or ".join(f"{clash} != concat('own ', doc_id)" for clash in CLASHES)).isEmpty(), name
        left[name] = docs.count() - kept.count()
        docs = kept
    ids = {row.doc_id: row.text for row in docs.where("doc_id < 0 or doc_id = " + str(copied.doc_id)).collect()}
    assert left["toxicity"] > 0 and left["personal data"] == 0
    assert copied.doc_id not in ids and -2 not in ids
    assert ids[-3] == "Write to [email] or [phone] today"
    mixed = corpus_pipeline.saved(corpus_pipeline.STAGES[-1][1](spark, docs, odd), "mixed")
    assert mixed.columns == [*docs.columns, "round"]
    assert mixed.select(*docs.columns).subtract(docs).isEmpty()
    assert mixed.groupBy("doc_id", "text").count().where("count > 4").isEmpty()


def test_stages_take_tables_without_words(spark, odd):
    docs = spark.createDataFrame([(1, None, "en", "a", 0), (2, "", None, None, 0), (3, " \n", "en", "a", 2)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, docs, odd).count() == 3, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).isEmpty()
