import corpus_pipeline as pipeline
from conftest import write_table
from llm.corpora import invented


def folder_with_benchmark(spark, scratch, rows, schema):
    write_table(spark, [(1, invented(2, 120))], "item_id long, text string", scratch, "benchmark")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def test_stages_take_effect_and_keep_the_columns(spark, docs, scratch):
    folder = folder_with_benchmark(spark, scratch, [], docs.schema)
    identified = pipeline.keep_identified_languages(spark, docs, folder)
    assert identified.columns == docs.columns
    assert {None, "", "   \n", "!?."}.isdisjoint(r["text"] for r in identified.collect())

    single = pipeline.drop_near_duplicates(spark, docs, folder)
    assert single.columns == docs.columns
    left = {r["doc_id"] for r in single.collect()}
    assert 0 in left and None in left and left.isdisjoint({1, 2, 3, 18, 19})

    clean = pipeline.drop_contaminated(spark, docs, folder)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in clean.collect()} == {10, 11}

    mixed = pipeline.mix_to_targets(spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_run(spark, docs, rows, no_docs, scratch):
    folder = folder_with_benchmark(spark, scratch, rows, "doc_id long, text string, lang string, source string, n_chars long")
    tokens = pipeline.run(spark, folder).collect()
    assert tokens and {r["doc_id"] for r in tokens}.isdisjoint({1, 2, 3, 4, 5, 6, 7, 10, 11})
    docs = no_docs
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_stages_keep_clean_documents(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    write_table(spark, [(1, "yes"), (2, "New York")], "item_id long, text string", scratch, "benchmark")
    english = "the cat and the dog sat on the mat while it rained on the hill and in the town"
    texts = [(i, f"{english} {i}", None, "s", 1) for i in range(20)] + [(20, "Yes, New York!", None, "s", 1)]
    unlabelled = spark.createDataFrame(texts + [(30, "12 ?!", None, "s", 1), (31, None, None, "s", 1)], schema)
    kept = pipeline.keep_identified_languages(spark, unlabelled, scratch)
    assert {r["doc_id"] for r in kept.collect()} == set(range(21))
    assert pipeline.drop_contaminated(spark, kept, scratch).count() == 21

    foreign = (40, "Ξεσκεπάζω την ψυχοφθόρα βδελυγμία", None, "s", 1)
    labelled = spark.createDataFrame([(i, t, "en", s, n) for i, t, _, s, n in texts] + [foreign], schema)
    assert {r["doc_id"] for r in pipeline.keep_identified_languages(spark, labelled, scratch).collect()} == set(range(21))
