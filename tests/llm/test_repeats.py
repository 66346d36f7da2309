"""Removed bytes are those that a plain count of all passages finds."""

import os
from collections import Counter

import numpy as np
import pytest

from learnlake.llm import repeats


def plain_removal(texts, length=200):
    raw = [(t or "").encode() for t in texts]
    often = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if often[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(np.frombuffer(t, np.uint8)[~gone]))
    return out


def made_texts():
    rng = np.random.default_rng(9)
    draw = lambda n: "".join(rng.choice(list("abcdefgh  é\n"), n))
    shared = [draw(int(n)) for n in rng.integers(150, 900, 8)]
    texts = [None, "", "short", "a" * 199, "a" * 200, "b" * 201, "xy" * 300, draw(3000), "", shared[0]]
    for _ in range(60):
        parts = []
        for _ in range(int(rng.integers(1, 5))):
            part = shared[int(rng.integers(len(shared)))]
            a, b = sorted(rng.integers(0, len(part) + 1, 2))
            parts += [part[a:b], draw(int(rng.choice([0, 1, 30, 300])))]
        texts.append("".join(parts))
    return texts + texts[-5:]


@pytest.mark.parametrize("block", [1 << 20, 2000])
def test_removal_equals_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 5000)
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    want = plain_removal(texts)
    assert [bytes(got[i].kept) for i in range(len(texts))] == want
    for i, text in enumerate(texts):
        assert got[i].n_bytes == len((text or "").encode()) == len(want[i]) + sum(s.end - s.begin for s in got[i].spans)


def test_whole_documents(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).where("length(text) < 3000")
    rows = docs.toPandas()
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).select("doc_id", "kept").collect()}
    assert [got[i] for i in rows.doc_id] == plain_removal(rows.text)


def test_passages_with_one_equal_hash_are_told_apart():
    rows = np.array([[5, 1], [5, 2], [6, 1], [5, 2], [7, 7]], np.uint64)
    assert repeats._judge_passages(rows, np.array([1, 1, 1, 1, 2])).tolist() == [0, 1, 0, 1, 1]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
