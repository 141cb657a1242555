"""The quality model: accuracy on labels it never saw, table scoring, and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetmeter.llm import jobs, quality

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def tables(spark):
    return jobs.table(spark, TABLES, "documents"), jobs.table(spark, TABLES, "labels")


@pytest.fixture(scope="module")
def model(tables):
    return jobs.quality_model(*tables)


def scores(df):
    return {r.doc_id: r.score for r in df.collect()}


def test_held_out_documents_are_told_apart(tables, model):
    docs, labels = tables
    unseen = labels.where(jobs.held_out()).where("quality is not null")
    rows = quality.score_documents(docs, model).join(unseen, "doc_id").select("score", "quality").toPandas()
    good, poor = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert len(good) > 50 and len(poor) > 10
    assert (good[:, None] > poor).mean() > 0.97
    assert ((rows.score >= jobs.GOOD) == (rows.quality == 1)).mean() > 0.9


def test_held_out_labels_and_other_columns_change_nothing(tables, model):
    docs, labels = tables
    turned = labels.withColumn("quality", F.when(jobs.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    disguised = docs.withColumns({"lang": F.lit("xx"), "source": F.lit("elsewhere"), "n_chars": F.lit(0).cast("bigint")}).repartition(5)
    assert scores(quality.score_documents(disguised, jobs.quality_model(disguised, turned))) == scores(quality.score_documents(docs, model))


def test_table_scores_equal_a_plain_sum_over_tables(documents, model):
    texts = [None, "", " ", "word " * 50000, "x" * 100000, "A plain sentence, with words of all kinds.", "A plain sentence, with words of all kinds.", "$$$ 123 !!!", "é中🙂\x00"]
    found = scores(quality.score_documents(documents(texts), model))
    import pyarrow as pa

    for i, text in enumerate(texts):
        features = quality.text_features(pa.array([text or ""], pa.large_string()))[0]
        total = model.base
        for x, edges, table in zip(features, model.edges, model.tables):
            total += table[sum(x >= e for e in edges)]
        for a, b, table in model.pairs:
            total += table[sum(features[a] >= e for e in model.coarse[a]), sum(features[b] >= e for e in model.coarse[b])]
        assert 0 <= found[i] <= 1 and found[i] == pytest.approx(1 / (1 + np.exp(-total)))
    assert found[0] == found[1] and found[5] == found[6]


def test_filter_keeps_rows_whole(spark, documents, model):
    docs = documents([(1, "A plain sentence."), (1, "A plain sentence."), (2, None)]).withColumn("score", F.lit("own")).withColumn("features", F.lit(3))
    assert sorted(map(str, quality.without_poor_documents(docs, model, 0.0).collect())) == sorted(map(str, docs.collect()))
    assert quality.without_poor_documents(docs, model, 1.1).count() == 0
    assert quality.without_poor_documents(docs.where("false"), model, 0.0).count() == 0


def test_few_or_no_labels_give_a_constant(spark, documents):
    docs = documents(["a b c", "d e f"])
    for rows in ([], [(0, None)], [(0, 1), (1, 1), (9, 0)]):
        labels = spark.createDataFrame(rows, "doc_id bigint, quality int")
        assert len(set(scores(quality.score_documents(docs, quality.learn_quality(docs, labels))).values())) == 1
