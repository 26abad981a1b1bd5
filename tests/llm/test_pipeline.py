"""The corpus pipeline on small made-up tables: missing and empty texts, repeats, clashing columns, no rows at all."""

import corpus_pipeline
from quantlake.llm.tables import new_folder

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _id string"


def tables(spark, documents):
    folder = new_folder(spark, "made-up")
    spark.createDataFrame([(i, text, "en", "web", len(text or ""), "x") for i, text in documents], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, 1) for i, _ in documents]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, words("exam", 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def words(stem, n):
    return " ".join(f"{stem}{i}" for i in range(n))


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    kept = {1: words("alpha", 40), 2: words("beta", 40) + "\n" + words("gamma", 12)}
    rest = {3: words("alpha", 40) + " more", 4: "see " + words("exam", 30), 5: None, 6: ""}
    folder = tables(spark, [*kept.items(), *rest.items()])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    left = {row.doc_id: row.text for row in docs.collect()}
    assert {i: left[i] for i in kept} == kept
    assert not left.keys() & {3, 4}


def test_pipeline_of_an_empty_table(spark):
    assert corpus_pipeline.run(spark, tables(spark, [])).count() == 0
