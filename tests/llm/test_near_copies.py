"""Groups of near copies agree with comparing all pairs of full shingle sets."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlake.llm import near_copies


def sets_of(texts):
    out = []
    for key, text in texts:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append((key, {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()))
    return out


def all_pairs(texts):
    sets = sets_of(texts)
    group = {k: k for k, _ in sets}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[i + 1 :]:
            if x and 100 * len(x & y) >= 85 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(s), group[k], group[k] == k) for k, s in sets}


def families(many=14, size=16, seed=6):
    """Texts edited step by step, so that similar ones form chains as well as clusters."""
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(2000)] + ["É!", "a-b"]
    texts = []
    for family in range(many):
        base = list(rng.choice(vocabulary, int(rng.integers(20, 500))))
        copy = base.copy()
        for _ in range(size):
            if family % 2:
                copy = base.copy()
            for at in rng.integers(0, len(base), int(rng.integers(0, 2 + len(base) // 30))):
                copy[at] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy))
    order = rng.permutation(len(texts))
    texts = [texts[i] for i in order]
    texts += [None, "", " \n ", "two words", "Two\tWORDS", "two", "one two three", "a b a b a b", "a b a b"] + [texts[0]] * 30 + [texts[1].upper()]
    return [(i * 5 + 2, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("shingles", [near_copies.BLOCK_SHINGLES, 900])
def test_groups_equal_all_pairs(spark, monkeypatch, shingles):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", shingles)
    texts = families()
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"rep": F.lit("x"), "n": F.lit(1)})
    result = near_copies.near_copies(docs.repartition(4))
    want = all_pairs(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in result.collect()} == want
    assert 20 < len({g for _, g, _ in want.values()}) < len(texts) - 60
    assert result.columns == ["doc_id", "n_shingles", "component_id", "kept"]


def test_repeated_rows_missing_keys_and_no_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, None), (4, "x")]
    got = Counter(tuple(r) for r in near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == {(1, 2, 1, True): 2, (None, 2, 1, False): 1, (None, 0, None, True): 1, (4, 1, 4, True): 1}
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_at_the_threshold_survive_the_batches():
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(300):
        shared, a, b = np.split(np.unique(rng.integers(0, 2**63, 1000, dtype=np.uint64))[rng.permutation(1000)], [850, 925])
        sets += [np.sort(np.concatenate([shared, a])), np.sort(np.concatenate([shared, b]))]
    assert all(near_copies.similar(x, y, 85) for x, y in zip(sets[::2], sets[1::2]))
    values = near_copies.signatures(sets)
    assert len(near_copies.likely(values[::2], values[1::2], 85)) == 300
    assert len(near_copies.likely(values[:-2:2], values[3::2], 85)) == 0
