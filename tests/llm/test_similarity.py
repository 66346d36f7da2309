"""The similarity join agrees with comparing all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlake.llm import components, similarity
from tests.llm.test_passages import words


def all_pairs(texts, threshold=0.8):
    sets = {}
    for key, text in texts:
        w = words(text)
        sets[key] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links, group = {k: 0 for k in sets}, {k: k for k in sets}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (group[k], links[k]) for k in sets}


def near_copies(families=12, size=14, seed=4):
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(families):
        base = list(rng.choice(vocabulary, int(rng.integers(30, 400))))
        for _ in range(size):
            copy = base.copy()
            for at in rng.integers(0, len(base), int(rng.integers(0, 1 + len(base) // 30))):
                copy[at] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy))
    texts += [None, "", " . ", "two words", "Two, words!", "two", "one two three four five", "one two three four five"] + [texts[0]] * 20
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_links_and_groups_equal_all_pairs(spark, monkeypatch):
    texts = near_copies()
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("rep", F.lit("x"))
    want = all_pairs(texts)
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity.similar_documents(docs).collect()}
    assert got == want
    # neighbourhoods cut into many blocks
    monkeypatch.setattr(similarity, "BLOCK", 4)
    assert {r.doc_id: (r.class_id, r.n_links) for r in similarity.similar_documents(docs).collect()} == want
    kept = similarity.keep_one(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for g, _ in want.values()})
    assert kept.columns == docs.columns


def test_repeated_rows_count_once_each(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(1, text), (1, text), (3, text + " more"), (None, "x y")]
    found = similarity.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_links) for r in found.collect()) == [(0, 0), (1, 2), (1, 2), (3, 2)]


def test_empty_table(spark):
    assert similarity.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("chunk", [components.CHUNK_EDGES, 20])
def test_components_of_a_long_chain_and_a_star(spark, monkeypatch, chunk):
    monkeypatch.setattr(components, "CHUNK_EDGES", chunk)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 2)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}}


def test_small_graphs_take_few_jobs(spark):
    edges = spark.range(3000).selectExpr("id * 7919 % 3001 a", "(id + 1) * 7919 % 3001 b").checkpoint()
    spark.sparkContext.setJobGroup("chain", "one long chain in random order")
    try:
        assert components.components(edges).where("root = 0").count() == 3001
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 15
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
