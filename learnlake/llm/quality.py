"""Document quality scores learned from preference pairs.

A Bradley-Terry model gives every document a strength ``w . features`` such
that the odds of preferring one document to another are the exponential of
the difference.  Every document labelled good is preferred to every one
labelled bad, and the logistic loss over all these pairs is minimized by
Newton's method.  Pairs are not listed: each step is one aggregation that sums
the features of documents by label and strength, in cells ``1 / CELLS`` wide,
and cells are then compared with each other.

The cut between good and bad is a quantile of the strengths of all labelled
documents: the share of bad labels.  Scores are squeezed to 0..1 so that the cut
lies at ``CUT``.

Defined cases: a null, empty or blank text has no words and scores 0.
Documents with equal texts score alike.  Labels other than 0 and 1, and those of
absent documents, are not learned from.  With labels of one kind only, every
text with words scores that label; without any, 1.  Extra columns are kept and may have any name but those added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.sampling import sample_of_each_label
from learnlake.llm.text_bytes import SPACE, Chunk, StretchHash, byte_class, combine, map_texts, per_text, runs, sums
from learnlake.session import scratch_path

CUT = 0.7
FEATURES = 10
# Cells of strength in a unit, for comparing documents, and steps in a unit to which strengths are rounded.
CELLS = 16
STEPS = 1024
# Keeps weights finite where the labels can be told apart without fault.
_PENALTY = 1e-3

_LETTER = byte_class([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_DIGIT = byte_class(range(0x30, 0x3A))
_UPPER = byte_class(range(0x41, 0x5B))
_STOP = byte_class(b".,;:!?'\"()-")
_NEWLINE = byte_class(b"\n")
_SYMBOL = ~(_LETTER | _DIGIT | _STOP | SPACE)


def _distinct(texts: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes in each text."""
    key = (texts.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20))
    key.sort()
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    return np.bincount((key[first] >> np.uint64(44)).astype(np.int64), minlength=n)


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each text, and its number of words."""
    data, offsets, n = chunk.data, chunk.offsets, len(chunk)
    starts, ends = runs(~SPACE[data], offsets)
    words = per_text(starts, offsets)
    text_of = np.repeat(np.arange(n), words)
    hashed = StretchHash(data)
    hashes = hashed(starts, ends)
    pairs = combine(hashes, 2)
    same = text_of[1:] == text_of[:-1]
    echo = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & same]) if len(hashes) else np.empty(0, bool)

    line_starts, line_ends = runs(~_NEWLINE[data], offsets)
    lines = per_text(line_starts, offsets)
    line_hashes = hashed(line_starts, line_ends)

    size = np.maximum(np.diff(offsets), 1)
    some = np.maximum(words, 1)
    per_byte = lambda table: sums(table[data], offsets) / size
    columns = [
        np.log1p(words),
        np.sqrt(per_byte(_SYMBOL)),
        per_byte(_STOP),
        per_byte(_DIGIT),
        per_byte(_UPPER),
        np.log(size / some),
        1 - _distinct(text_of, hashes, n) / some,
        1 - (_distinct(text_of[1:][same], pairs[same], n) + 1) / some,
        np.sqrt(np.bincount(text_of[echo], minlength=n) / some),
        np.sqrt(1 - _distinct(np.repeat(np.arange(n), lines), line_hashes, n) / np.maximum(lines, 1)),
    ]
    return np.column_stack(columns), words


@dataclass
class Ranking:
    """Strengths of documents: weights over standardized features, the cut, and the spread of scores."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0
    spread: float = 1.0

    def standardized(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -8, 8)

    def steps(self, x: np.ndarray) -> np.ndarray:
        """Strengths as whole numbers of steps, so that equal texts are equally strong in every batch."""
        return np.rint(STEPS * (self.standardized(x) @ self.weights)).astype(np.int64)

    def score(self, x: np.ndarray, words: np.ndarray) -> np.ndarray:
        odds = (self.steps(x) / STEPS - self.cut) / self.spread + np.log(CUT / (1 - CUT))
        return np.where(words > 0, 1 / (1 + np.exp(-np.clip(odds, -500, 500))), 0.0)


# Gives a key and some values for each row of features and its label (true: good).
Measure = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Sums the given number of values by key over all labelled documents: the keys, rising, and a row of sums for each.
Totals = Callable[[Measure, int], tuple[np.ndarray, np.ndarray]]


def _by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    return found, np.add.reduceat(values[order], first, axis=0) if len(found) else values


def _compare(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean loss over all pairs of a good and a bad document, its gradient and its second derivatives.

    Each cell is the sum of ``outer(v, v)`` over its documents, where ``v`` is 1 followed by the features.
    """
    n, m = good[:, 0, 0], bad[:, 0, 0]
    pairs = n.sum() * m.sum()
    strength, other = good[:, 0, 1:] @ weights / n, bad[:, 0, 1:] @ weights / m
    loss, slope, curve = 0.0, np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
    for at in range(0, len(n), 256):
        part, count = good[at : at + 256], n[at : at + 256]
        behind = other - strength[at : at + 256, None]
        wrong = 1 / (1 + np.exp(-np.clip(behind, -500, 500)))
        bend = wrong * (1 - wrong)
        loss += count @ np.logaddexp(0, behind) @ m
        slope += (count @ wrong) @ bad[:, 0, 1:] - (wrong @ m) @ part[:, 0, 1:]
        mixed = part[:, 0, 1:].T @ bend @ bad[:, 0, 1:]
        curve += np.tensordot(bend @ m, part[:, 1:, 1:], 1) + np.tensordot(count @ bend, bad[:, 1:, 1:], 1) - mixed - mixed.T
    return (loss / pairs + _PENALTY / 2 * weights @ weights, slope / pairs + _PENALTY * weights,
            curve / pairs + _PENALTY * np.eye(len(weights)))


def _fit(totals: Totals, width: int) -> Ranking:
    """Learn from all documents that ``totals`` sums over; they have ``width`` features."""
    labels, moments = totals(lambda x, good: (good.astype(np.int64), np.column_stack([np.ones(len(x)), x, x * x])), 1 + 2 * width)
    if len(labels) < 2:
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 50.0 if 0 in labels else -50.0)
    n_bad, n = moments[0, 0], moments[:, 0].sum()
    centre, squares = np.split(moments[:, 1:].sum(0) / n, 2)
    # rounded, as the last digits of sums depend on the order of the tasks
    ranking = Ranking(centre.round(9), np.sqrt(np.maximum(squares - centre**2, 0)).round(9) + 1e-6, np.zeros(width))

    upper = np.triu_indices(width + 1)

    def cells(x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        v = np.column_stack([np.ones(len(x)), ranking.standardized(x)])
        return 2 * np.floor(CELLS * (v[:, 1:] @ ranking.weights)).astype(np.int64) + good, v[:, upper[0]] * v[:, upper[1]]

    best, least = ranking.weights, np.inf
    for _ in range(50):
        keys, found = totals(cells, len(upper[0]))
        outer = np.zeros((len(keys), width + 1, width + 1))
        outer[:, upper[0], upper[1]] = outer[:, upper[1], upper[0]] = found
        loss, slope, curve = _compare(outer[keys % 2 == 1], outer[keys % 2 == 0], ranking.weights)
        if loss < least + 1e-4:
            best, least = ranking.weights, min(loss, least)
            ranking.weights = best - np.linalg.solve(curve, slope)
        else:  # too far
            ranking.weights = (ranking.weights + best) / 2
        if np.abs(ranking.weights - best).max() < 1e-3:
            break
    ranking.weights = ranking.weights.round(6)

    steps, count = totals(lambda x, good: (ranking.steps(x), np.ones((len(x), 1))), 1)
    up_to = np.cumsum(count[:, 0])
    # half way between the last document below the quantile and the first above it
    ranking.cut = float(steps[np.searchsorted(up_to, [n_bad - 0.5, n_bad + 0.5])].mean() / STEPS)
    away, count = _by_key(np.abs(steps / STEPS - ranking.cut), count)
    ranking.spread = float(away[np.searchsorted(np.cumsum(count[:, 0]), n / 2)]) / 3 + 1e-6
    return ranking


def fit_pairs(x: np.ndarray, good: np.ndarray, weight: np.ndarray | None = None) -> Ranking:
    """Learn from all pairs of a good and a bad row of features.

    ``weight`` says how many documents each row stands for (by default, one).
    """
    weight = np.ones(len(good)) if weight is None else weight

    def totals(measure: Measure, width: int) -> tuple[np.ndarray, np.ndarray]:
        keys, values = measure(x, good)
        return _by_key(keys, values * weight[:, None])

    return _fit(totals, x.shape[1])


def _totals_of(rows: DataFrame) -> Totals:
    """Sums over rows of (x, good, weight), worked out where the rows are."""

    def totals(measure: Measure, width: int) -> tuple[np.ndarray, np.ndarray]:
        names = [f"value{k}" for k in range(width)]

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    x, good, weight = (column.to_numpy(zero_copy_only=False) for column in (batch.column(0).flatten(), *batch.columns[1:]))
                    keys, values = measure(x.reshape(len(batch), -1), good)
                    keys, values = _by_key(keys, values * weight[:, None])
                    yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, values.T)], ["key", *names])

        parts = rows.mapInArrow(run, ", ".join(["key long", *[f"{name} double" for name in names]]))
        found = parts.groupBy("key").agg(*[F.sum(name).alias(name) for name in names]).toArrow().sort_by("key")
        return found["key"].to_numpy(), np.column_stack([found[name].to_numpy() for name in names])

    return totals


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
          sample_size: int | None = None) -> Ranking:
    """Fit a ranking on all labelled documents (``label`` 1: good, 0: bad).

    For a quick trial, ``sample_size`` limits how many are learned from; some of each label are.
    """

    def measure(chunk: Chunk) -> list:
        x, words = features(chunk)
        return [list(x), words]

    labels = labels.where(F.col(label).isin(0, 1))
    added = "x array<double>, words long"
    if sample_size is None:
        # features are far smaller than texts, so they are what is moved to the labels
        measured = map_texts(documents.select(F.col(key).alias("_key"), "text"), added, measure, keep=["_key"]).where("words > 0")
        known = labels.select(F.col(key).alias("_key"), F.col(label).alias("label")).distinct()
        rows = measured.join(known, "_key").withColumn("weight", F.lit(1.0))
    else:
        sample = sample_of_each_label(documents, labels, key, label, sample_size, having=r"[^\x20\x09-\x0D]")
        rows = map_texts(sample, added, measure, keep=["label", "weight"]).where("words > 0")
    path = scratch_path(documents.sparkSession, "quality")
    rows.select("x", (F.col("label") == 1).alias("good"), "weight").write.parquet(path)
    return _fit(_totals_of(documents.sparkSession.read.parquet(path)), FEATURES)


def score_quality(documents: DataFrame, ranking: Ranking, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (all by default) of every document with ``score``, 0 to 1; ``CUT`` or more means good."""
    return map_texts(documents, "score double", lambda chunk: [ranking.score(*features(chunk))], keep)
