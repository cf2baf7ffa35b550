"""Mixing, sharding, quality scores, vectors and the whole pipeline on small tables that the tests build."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import mixing, quality, sharding, similar_vectors


def test_mixture_reaches_its_targets_and_repeats(spark, corpus, empty):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
                                      F.when(F.col("id") % 3 == 0, "hot").otherwise("rest").alias("source"))
    targets = spark.createDataFrame([("hot", 0.5), ("rest", 0.5)], "source string, weight double")
    mixed = mixing.poisson_mixture(docs, targets, growth=2.0, seed=3).cache()
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(n == pytest.approx(30_000, abs=5 * math.sqrt(30_000)) for n in counts.values())
    copies = mixed.where("source = 'hot'").groupBy("doc_id").count().groupBy("count").count().collect()
    assert {r[0]: r[1] for r in copies}[3] == pytest.approx(10_000 * math.exp(-3) * 27 / 6, rel=0.1)  # a Poisson count with mean 3
    assert mixed.exceptAll(mixing.poisson_mixture(docs, targets, growth=2.0, seed=3)).isEmpty()
    assert {*mixing.poisson_mixture(corpus).columns} == {*corpus.columns, "copy"}
    assert mixing.poisson_mixture(empty).count() == 0


def test_shards_are_even_and_hold_the_mixture(spark, corpus, empty):
    docs = spark.range(10_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(
        F.concat(F.lit("s"), F.col("id") % 7)).alias("source"))
    shares = docs.groupBy("source").count().collect()
    placed = sharding.stratified_shards(docs, 7).toPandas()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard))) and len(shard) in (1428, 1429)
        for source, n in shares:
            own = shard["source"].isna() if source is None else shard["source"] == source
            assert abs(own.sum() - n / 7) <= 2
    assert sorted(placed["doc_id"]) == list(range(10_000))
    assert sharding.stratified_shards(corpus.withColumn("slot", F.lit("clash")), 9).count() == corpus.count()
    assert sharding.stratified_shards(empty, 3).count() == 0


def test_quality_keeps_clean_text_and_drops_junk(spark, corpus, empty):
    draw = random.Random(3)
    common, rare = [f"w{k}" for k in range(60)], [f"r{k}" for k in range(5000)]
    # Made-up junk: words that hardly occur elsewhere, over and over.
    clean = [" ".join(draw.choice(common if draw.random() < 0.7 else rare) for _ in range(draw.randint(5, 200))) for _ in range(900)]
    junk = [" ".join([f"zz{draw.randrange(10**6)}!!"] * 40) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(clean + junk)], "doc_id long, text string, lang string")
    scores = quality.quality_scores(docs, docs.where("doc_id < 600").select("doc_id")).toPandas().set_index("doc_id").sort_index()
    assert scores.loc[:899, "kept"].mean() > 0.98 and not scores.loc[900:, "kept"].any()
    scored = quality.quality_scores(corpus, corpus.select("doc_id"))
    assert scored.count() == corpus.count() and scored.where("n_words = 0 and not kept").isEmpty()
    assert quality.quality_scores(corpus, corpus.select("doc_id").limit(0)).where("not kept").isEmpty()
    assert quality.quality_scores(empty, corpus.select("doc_id")).count() == 0


def test_quality_judges_small_languages_by_their_own_text(spark):
    draw = random.Random(4)
    # Made-up texts: the small language "xx" has many more words than "en", and "yy" has no trusted text.
    words = {"en": [f"e{k}" for k in range(50)], "xx": [f"x{k}" for k in range(3000)], "yy": [f"y{k}" for k in range(3000)]}
    langs = ["en"] * 600 + ["xx"] * 80 + ["yy"] * 20
    rows = [(k, " ".join(draw.choices(words[lang], k=100)), lang) for k, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    scores = quality.quality_scores(docs, docs.where("doc_id < 640").select("doc_id")).toPandas()
    assert scores[scores["doc_id"] >= 640].groupby("lang")["kept"].mean().to_dict() == {"xx": pytest.approx(1, abs=0.1), "yy": 1}


def test_toxic_text_is_not_trusted(spark, tmp_path):
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 1, None), (5, 1, 0), (5, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert {r["doc_id"] for r in quality.trusted_ids(spark, str(tmp_path)).collect()} == {1, 4}


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((8, 24))
    points = np.concatenate([rng.standard_normal((300, 24)), *(c + 0.12 * rng.standard_normal((n, 24)) for c, n in zip(centres, (2, 3, 5, 9, 20, 50, 90, 300)))])
    rows = [(k * 2, [float(x) for x in p]) for k, p in enumerate(points)]
    rows += [(5001, rows[0][1]), (5003, rows[400][1]), (5003, rows[400][1])]
    odd = [(7001, None), (7003, [0.0] * 24), (7005, [float("nan")] * 24), (7007, [None] + [1.0] * 23), (7009, [1.0]), (7011, [float("inf")] * 24)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    lowest = np.array([i for i, _ in rows])
    while True:
        spread = np.where(linked, lowest, 10**6).min(1)
        if (spread == lowest).all():
            break
        lowest = spread
    expected = [(i, int(n) - 1, int(c), i == c) for (i, _), n, c in zip(rows, linked.sum(1), lowest)] + [(i, 0, i, True) for i, _ in odd]
    found = similar_vectors.similar_vector_classes(vectors).collect()
    same = len(set(map(tuple, found)) & set(expected)) / len(set(expected))
    assert len(found) == len(expected) and same > 0.99
    assert similar_vectors.similar_vector_classes(vectors.limit(0)).count() == 0


def test_tight_groups_that_link_to_each_other_are_one_component(spark):
    rng = np.random.default_rng(2)
    large, first, other = np.linalg.qr(rng.standard_normal((24, 3)))[0].T
    second = 0.91 * first + np.sqrt(1 - 0.91**2) * other
    points = np.concatenate([c + 0.0005 * rng.standard_normal((n, 24)) for c, n in ((large, 600), (first, 15), (second, 15))]
                            + [rng.standard_normal((500, 24))])
    vectors = spark.createDataFrame([(k, [float(x) for x in p]) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in similar_vectors.similar_vector_classes(vectors).collect()}
    assert all(found[k]["component_id"] == 600 and found[k]["n_links"] == 29 for k in range(600, 630))


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, corpus, tmp_path):
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    corpus.select("doc_id", F.lit(1).alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    docs = corpus
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == corpus.columns and docs.count() > 0
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
