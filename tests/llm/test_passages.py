"""Benchmark passages found with the index are those that a plain search finds."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlake.llm import decontamination
from learnlake.llm.fm_index import FMIndex

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items):
    windows = {}
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(name)
    out = {}
    for key, text in documents:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        out[key] = (len(w), len(hit), sorted(x for x in found if x is not None))
    return out


def rows():
    rng = np.random.default_rng(3)
    draw = lambda n: " ".join(rng.choice(["a", "b", "É1", "Dog", "x-y"], n))
    items = [(str(i), draw(int(rng.integers(8, 14)))) for i in range(12)] + [("short", "zeta  Eta"), ("none", " ,."), (None, "lone item"), ("gap", None)]
    texts = [draw(int(rng.integers(0, 400))) for _ in range(40)]
    texts += [f"{draw(6)} {items[i][1]} {draw(6)}" for i in range(12)]
    texts += [items[3][1].upper() + "! " + items[4][1], "ZETA eta zeta, eta", "a lone item", "zeta", "", None, "  ", "Zeta\nEta " * 300, items[5][1]]
    return [(i, t) for i, t in enumerate(texts)], items


@pytest.mark.parametrize("block_words", [10**6, 40])
def test_hits_equal_a_plain_search(spark, block_words):
    texts, items = rows()
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("hits", F.lit(1))
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string"), keep=["doc_id"], block_words=block_words)
    got = {r.doc_id: (r.n_words, r.n, r["items"]) for r in found.withColumn("n", decontamination.hit_words()).collect()}
    assert got == plain_search(texts, items)
    assert sum(n > 0 for _, n, _ in got.values()) > 10


@pytest.mark.parametrize("block_words", [10**6, 5])
def test_removal_leaves_no_window_and_clean_texts_alone(spark, block_words):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [(1, f"Before, {item}: after it"), (2, item), (3, "one two three"), (4, None), (5, f"é {item.upper()} {item} é")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"items": F.lit(7), "_text": F.lit("own"), "_earlier": F.lit(0)})
    bench = spark.createDataFrame([("i", item), ("j", "unseen words here")], "item_id string, text string")
    left = decontamination.remove_passages(docs, bench, block_words=block_words)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: "Before, \n: after it", 3: "one two three", 4: None, 5: "é \n é"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.benchmark_hits(docs, bench).first().hits == []
    assert decontamination.benchmark_hits(docs.limit(0), bench).count() == 0


def test_index_finds_every_position():
    text = np.random.default_rng(1).integers(1, 4, 500)
    index = FMIndex(text)
    phrases = np.array([[1, 2, 3], [0, 2, 2], [3, 3, 3], [0, 0, 9]])
    low, high = index.search(phrases, np.array([3, 2, 3, 1]))
    for phrase, a, b in zip(phrases, low, high):
        p = phrase[phrase > 0]
        want = [i for i in range(len(text) - len(p) + 1) if (text[i : i + len(p)] == p).all()]
        assert sorted(index.locate(np.arange(a, b))) == want
