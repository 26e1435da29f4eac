import pytest
from pyspark.sql import functions as F

from starmart.llm import ranking
from tests.llm.conftest import prose
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ranking_matches_the_statement(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(ranking.benchmark_matches(spark, folder), folder, ranking.BENCHMARK_MATCHES_SQL)


def test_segments_and_blocks_do_not_change_the_ranking(spark, small_dir, monkeypatch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    whole = sorted(ranking.ranked_documents(docs, items, top=7).collect())
    parts = ranking.ranked_documents(docs.repartition(9), items, top=7, block_terms=150)
    assert sorted(parts.collect()) == whole


def test_equal_scores_rank_by_id_and_unmatched_texts_have_no_rows(spark):
    rows = [(i, prose(1, 30)) for i in range(60, 0, -1)] + [(None, prose(1, 30)), (61, None), (62, ""), (63, "?!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("kept")).repartition(4)
    items = spark.createDataFrame([("a", prose(1, 5)), ("a", prose(1, 5)), ("b", None), ("c", "..."), ("d", "zzzz"), (None, prose(1, 3))],
                                  "item_id string, text string")
    found = ranking.ranked_documents(docs, items, top=70).orderBy("item_id", "rank").collect()
    assert [r.doc_id for r in found if r.item_id == "a"] == [*range(1, 61), None]
    assert {r.item_id for r in found} == {"a", None}
    assert len({r.score for r in found if r.item_id == "a"}) == 1
    assert ranking.ranked_documents(docs.limit(0), items).count() == 0
    assert ranking.ranked_documents(docs, items.limit(0)).count() == 0


def test_each_segment_of_the_index_has_a_file_of_its_own(spark):
    docs = spark.range(2 * ranking.SEGMENT_DOCS + 9_000, numPartitions=1).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    index = ranking.stored_index(docs)
    assert len(index.inputFiles()) == index.count() == 3
