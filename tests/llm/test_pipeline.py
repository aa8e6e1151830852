import random

import corpus_pipeline
from storepulse.session import new_path

RNG = random.Random(3)
WORDS = {"aa": ["bala", "lomi", "tulo", "mi", "baba"], "bb": ["ekstr", "onk", "ugug", "strek", "onkek"]}
prose = lambda lang, n: " ".join(RNG.choice(WORDS[lang]) + str(RNG.randrange(50) or "") for _ in range(n))


def test_each_stage_removes_what_it_is_for_and_keeps_the_rest(spark):
    rows = [(i, prose("ab"[i % 2] * 2, 60), "ab"[i % 2] * 2, f"s{i % 4}", 7) for i in range(120)]
    rows += [(200, rows[0][1] + " ", "aa", "s1", 7), (201, rows[1][1] + " onk", "bb", "s1", 7), (202, None, "aa", None, None), (203, " 17 ", None, "s1", 4)]
    exam = prose("aa", 30)
    rows += [(204, f"{prose('aa', 50)} {exam} {prose('aa', 50)}", "aa", "s2", 7)]
    folder = new_path(spark, "pipeline-test")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, gone = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == columns
        left = left.cache()
        gone.append({r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in left.select("doc_id").collect()})
        docs = left
    assert gone == [{202, 203}, {0}, {201}, {204}]

    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*columns, "training_position"]
    planned = [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, folder).collect()]
    assert [r.doc_id for r in mixed.orderBy("training_position", "doc_id").collect()] == planned
    assert {r.doc_id for r in mixed.collect()} <= set(range(1, 120)) | {200}


def test_every_stage_takes_an_empty_table_after_the_first(spark):
    folder = new_path(spark, "pipeline-empty")
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == [], name


def test_a_corpus_without_languages_passes_the_first_stage(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.drop_unknown_languages(spark, docs, "unused").count() == 2
