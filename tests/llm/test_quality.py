"""The quality classifier: accuracy on documents held out from learning, its formula, and odd texts."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from courtside.llm.quality import STATISTICS, QualityModel, learn_quality, quality_score, scored_documents, text_statistics, with_statistics


def text_of(seed, good):
    """Made-up texts: plain prose, or words with marks strewn in."""
    r = random.Random(seed)
    words = ["".join(r.choice("aeinorst") for _ in range(r.randint(2, 9))) for _ in range(r.randint(5, 300))]
    return " ".join(words if good else [w + r.choice(["###", "%%%", ""]) for w in words])


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, text_of(i, i % 3 > 0), int(i % 3 > 0), "clash") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, statistics string").repartition(4)
    measured = with_statistics(docs)
    model = learn_quality(measured.join(docs.where("doc_id < 400").select("doc_id", "quality"), "doc_id"))
    scores = {r.doc_id: r.score for r in measured.select("doc_id", quality_score(F.col("statistics"), model).alias("score")).collect()}
    right = [(scores[i] >= 0.5) == (quality == 1) for i, _, quality, _ in rows[400:]]
    assert np.mean(right) > 0.97


def test_labels_of_the_held_out_fold(spark, sf0001):
    got = scored_documents(spark, sf0001).toPandas()
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").toPandas()
    assert len(got) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert got["score"].between(0, 1).all() and (got["predicted"] == (got["score"] >= 0.5)).all()
    assert 0.2 < got["held_out"].mean() < 0.5
    both = got.merge(labels, on="doc_id")
    assert (both["predicted"] == both["quality"]).mean() > 0.8


def test_density_difference():
    r = np.random.default_rng(1)
    x = {0: r.normal(0, 1, (500, 3)), 1: r.normal(0.5, 2, (900, 3))}
    model = QualityModel({k: (len(v), v.sum(axis=0), v.T @ v) for k, v in x.items()})
    points = r.normal(0, 2, (20, 3))
    density = []
    for k in (0, 1):
        own = np.cov(x[k].T, bias=True)
        share = 3 / (3 + len(x[k]))
        within = sum(np.cov(v.T, bias=True) * len(v) for v in x.values()) / 1400
        cov = (1 - share) * own + share * np.diag(np.diag(within)) + 1e-4 * np.eye(3)
        apart = points - x[k].mean(axis=0)
        density.append(len(x[k]) / 1400 * np.exp(-0.5 * (apart @ np.linalg.inv(cov) * apart).sum(axis=1)) / np.sqrt(np.linalg.det(cov)))
    assert np.allclose(model.scores(points), density[1] / (density[0] + density[1]))


def test_odd_texts_and_labels(spark):
    texts = [None, "", " \n", "Oure", "Oure Oure oure", "a" * 3_000_000, "é# 1", "Oure Oure oure"]
    rows = text_statistics(pa.array(texts, type=pa.string()))
    assert not rows[:2].any() and (rows[4] == rows[7]).all() and np.isfinite(rows).all()
    assert rows[4][STATISTICS.index("words")] == np.log1p(3) and rows[4][STATISTICS.index("commonest_word")] == np.arcsin(1)
    empty = with_statistics(spark.createDataFrame([], "doc_id long, text string"))
    none = learn_quality(empty.withColumn("quality", F.lit(1)))
    assert none.scores(rows).tolist() == [0.5] * len(texts)
    few = with_statistics(spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string"))
    assert learn_quality(few.withColumn("quality", F.lit(0))).scores(rows).tolist() == [0.0] * len(texts)
    both = learn_quality(few.withColumn("quality", (F.col("doc_id") % 2).cast("int"))).scores(rows)
    assert ((both >= 0) & (both <= 1)).all()
