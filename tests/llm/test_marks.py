"""Joins with short lists."""

from bags import bag
from storepulse.llm.marks import join_few


def test_rows_without_partner_are_not_shuffled(spark, documents):
    docs = documents([(i, f"text {i}") for i in range(500)] + [(7, "again"), (8, None)]).select("doc_id", "text")
    few = spark.createDataFrame([(7, 1), (8, None), (9, 0), (9, 1), (1000, 1)], "doc_id int, toxic int")
    got = join_few(docs, few, "doc_id")
    assert bag(got.collect()) == bag(docs.join(few, "doc_id", "left").collect())
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()


def test_an_empty_list_has_no_partners(spark, documents):
    docs = documents([(1, "a"), (2, "b")]).select("doc_id", "text")
    got = join_few(docs, spark.createDataFrame([], "doc_id long, toxic int"), "doc_id")
    assert sorted((r.doc_id, r.toxic) for r in got.collect()) == [(1, None), (2, None)]
