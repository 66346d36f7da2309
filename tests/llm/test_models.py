"""Held-out accuracy of the learned operators, and their defined cases."""

import os
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlake.llm import language, mixing, quality, queries, sampling

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "12 34 --"), (5, "x" * 300_000), (6, "le chat et la souris"), (6, "le chat et la souris")]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("own")).withColumn("x", F.lit(1))


def test_quality_of_held_out_documents(spark, sf_dir):
    scored = queries.quality_scores(spark, sf_dir)
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert len(rows) > 50
    assert (rows.predicted == rows.quality).mean() > 0.95
    assert rows.predicted[rows.quality == 1].mean() > 0.97


def test_quality_of_odd_texts(spark, odd):
    x = np.array([[0.0, 1], [0, 2], [5, 1], [6, 2]])
    assert quality.fit_pairs(x, np.array([True, True, False, False])).score(x, np.ones(4)).round().tolist() == [1, 1, 0, 0]
    labels = spark.createDataFrame([(1, 1), (4, 0), (6, 1), (6, None), (None, 0)], "doc_id long, quality int")
    scores = quality.score_quality(odd, quality.train(odd, labels)).toPandas()
    assert len(scores) == len(ODD) and scores.score.between(0, 1).all()
    assert (scores.score[scores.doc_id <= 3] == 0).all()
    unlabelled = quality.train(odd, labels.limit(0))
    assert (quality.score_quality(odd, unlabelled).where("doc_id > 3").toPandas().score > 0.99).all()


def test_quality_weighs_every_pair():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2000, 3))
    good = x @ [2, -1, 0] + rng.normal(size=2000) > 1
    ranking = quality.fit_pairs(x, good)
    z = ranking.standardized(x)
    # the gradient of the loss over all pairs, listed one by one, vanishes
    wrong = 1 / (1 + np.exp((z[good] @ ranking.weights)[:, None] - z[~good] @ ranking.weights))
    gradient = (wrong.sum(0) @ z[~good] - wrong.sum(1) @ z[good]) / wrong.size + 1e-3 * ranking.weights
    assert np.abs(gradient).max() < 5e-4


def test_quality_is_learned_from_all_labelled_documents(spark):
    # made-up texts: digits are more frequent in later ones, and every seventh label is wrong
    documents = spark.range(20_000).selectExpr(
        "id doc_id", "concat(repeat('word ', 20 + int(id * 7919 % 101)), repeat('7', int(id / 200)), ' ', repeat('x', int(id * 31 % 97))) text")
    labels = documents.selectExpr("doc_id", "int((doc_id < 14000) != (doc_id % 7 = 0)) quality")
    scores = quality.score_quality(documents, quality.train(documents, labels), keep=["doc_id"])
    below = scores.where(F.col("score") < quality.CUT).count()
    assert abs(below - labels.where("quality = 0").count()) <= 10


def test_a_rare_label_is_learned(spark):
    # made-up texts: 3 bad ones among 30000 labelled, and labels of documents that don't exist
    good = lambda i: f"The house number {i} stands near a river, and people like it."
    documents = spark.range(30_000).selectExpr("id doc_id", "concat('The house number ', id, ' stands near a river, and people like it.') text").union(
        spark.createDataFrame([(50_000 + i, "## $$ || " * 40) for i in range(3)], "doc_id long, text string"))
    labels = documents.selectExpr("doc_id", "int(doc_id < 50000) quality").union(spark.range(10**6, 10**6 + 50_000).selectExpr("id", "0"))
    ranking = quality.train(documents, labels.where("doc_id < 50000 or doc_id > 50000"), sample_size=500)
    unseen = spark.createDataFrame([(1, good(-5)), (2, "|| $$ ## " * 30)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality.score_quality(unseen, ranking).collect()}
    assert scores[2] < quality.CUT <= scores[1]


def test_labels_of_one_kind(spark, odd):
    for label in (0, 1):
        ranking = quality.train(odd, spark.createDataFrame([(5, label), (6, label)], "doc_id long, quality int"))
        assert {round(r.score) for r in quality.score_quality(odd, ranking).where("doc_id > 3").collect()} == {label}


def test_language_of_held_out_documents(spark, sf_dir):
    found = queries.languages(spark, sf_dir)
    documents = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    rows = found.where("held_out").join(documents, "doc_id").toPandas()
    assert len(rows) > 100 and (rows.lang == rows.lang_pred).mean() > 0.97


def test_language_of_odd_texts(spark, odd):
    labels = spark.createDataFrame([(5, "xx"), (6, "fr"), (1, "de"), (2, None)], "doc_id long, lang string")
    rows = language.identify(odd, language.train(odd, labels)).toPandas().set_index("doc_id")
    assert rows.lang_pred.to_dict() == {1: "und", 2: "und", 3: "und", 4: "und", 5: "xx", 6: "fr"}
    assert (rows.score[rows.lang_pred == "und"] == 0).all()
    assert set(language.identify(odd, language.train(odd, labels.limit(0))).toPandas().lang_pred) == {"und"}


def test_rare_languages_are_learned(spark):
    # made-up texts: random words of two common languages and a rare one, which a plain sample of 60 would miss
    rng = np.random.default_rng(3)
    words = {"en": "the house and river with bread light for", "fr": "les maisons et une riviere avec du pain", "pl": "żółty kot już śpi książka świeży chleb źródło"}
    names = ["en"] * 1500 + ["fr"] * 1500 + ["pl"] * 2
    rows = [(i, " ".join(rng.choice(words[name].split(), 30)), name) for i, name in enumerate(names)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    unseen = spark.createDataFrame([(i, " ".join(rng.choice(text.split(), 30)), name) for i, (name, text) in enumerate(words.items())], documents.schema)
    model = language.train(documents, documents, sample_size=60)
    assert model.languages == ["en", "fr", "pl"]
    assert language.identify(unseen, model).where("lang_pred = lang").count() == 3
    assert mixing.train(documents, documents, sample_size=60).domains == ["en", "fr", "pl"]


@pytest.mark.parametrize("operator", [language, mixing])
def test_training_rows_stay_out_of_the_driver(spark, operator):
    # made-up texts
    documents = spark.range(1500).selectExpr("id doc_id", "concat('some words ', sha2(string(id), 256)) text", "if(id % 2 = 0, 'aa', 'bb') lang")
    tracemalloc.start()
    try:
        operator.train(documents, documents)
        assert tracemalloc.get_traced_memory()[1] < 10e6
    finally:
        tracemalloc.stop()


def test_samples_hold_every_label():
    assert sampling.quotas([9000, 900, 1], 100) == [76, 22, 1]
    assert sampling.quotas([5, 5, 5], 2) == [1, 1, 1] and sampling.quotas([3, 4], 100) == [3, 4] and sampling.quotas([], 10) == []


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 40])
def test_codewords_differ(n):
    code = language.codewords(n)
    assert len({tuple(row) for row in code}) == n


def test_mix_meets_its_targets(spark, sf_dir):
    documents = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    model = mixing.train(documents, documents.select("doc_id", "lang"))
    targets = {"de": 0.4, "en": 0.3, "es": 0.1, "fr": 0.2}
    rows = mixing.mixing_rates(documents, model, targets, keep=["doc_id"]).toPandas()
    tokens = (np.stack(rows.belief) * (rows.rate * rows.n_tokens).to_numpy()[:, None]).sum(0)
    assert np.allclose(tokens / rows.n_tokens.sum(), [targets[d] for d in model.domains], atol=0.005)
    assert (rows.rate >= 0).all()
    drawn = mixing.draw(mixing.mixing_rates(documents, model, targets, lowest=1.0))
    assert drawn.columns == documents.columns
    assert drawn.select("doc_id").distinct().count() == documents.count() < drawn.count()


def test_mix_meets_the_target_of_a_rare_domain(spark, caplog):
    # the texts are made up: 4 of 2000 belong to the rare domain, and the model gives them little belief in it
    def beliefs(chunk):
        rare = np.diff(chunk.offsets) > 1
        return [np.full(len(chunk), 100), [[0.85, 0.15] if x else [0.9999, 0.0001] for x in rare]]

    model = SimpleNamespace(domains=["common", "rare"], beliefs=beliefs)
    documents = spark.createDataFrame([(i, "xx" if i < 4 else "x") for i in range(2000)], "doc_id long, text string")
    targets = {"common": 0.99, "rare": 0.01}
    with caplog.at_level("INFO", "learnlake.llm.mixing"):
        rows = mixing.mixing_rates(documents, model, targets, keep=["doc_id"]).toPandas()
    tokens = (np.stack(rows.belief) * rows.rate.to_numpy()[:, None]).sum(0)
    assert np.allclose(tokens / 2000, [0.99, 0.01], rtol=0.003)
    assert "rare" in caplog.text


def test_mix_of_odd_texts(spark, odd):
    model = mixing.train(odd, spark.createDataFrame([(6, "fr"), (5, "xx")], "doc_id long, lang string"))
    assert mixing.mixing_rates(odd, model).where("rate >= 0").count() == len(ODD)
    nothing = mixing.train(odd.limit(0), odd.select("doc_id", F.lit("a").alias("lang")))
    assert {r.rate for r in mixing.mixing_rates(odd, nothing).collect()} == {1.0}
    assert mixing.mixing_rates(odd.limit(0), model).count() == 0
