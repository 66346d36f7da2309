"""Counts of hashed byte n-grams, the features of the language and domain classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from learnlake.llm.sampling import sample_of_each_label
from learnlake.llm.text_bytes import LOWER, SPACE, Chunk, byte_class, map_texts

Model = TypeVar("Model")

WIDTH = 4096
_LETTER = byte_class([*range(0x61, 0x7B), *range(0x80, 0x100)])
# Everything but letters counts as a blank, so digits and punctuation carry no language.
_PLAIN = np.where(_LETTER[LOWER], LOWER, np.uint8(0x20)).astype(np.uint32)
# Texts counted at once: their table of counts stays at 8 MB.
_BLOCK = 256


def ngram_shares(chunk: Chunk) -> np.ndarray:
    """For each text, the square roots of the shares of its hashed 1- to 3-grams of letters."""
    out = np.empty((len(chunk), WIDTH), np.float32)
    for first in range(0, len(chunk), _BLOCK):
        offsets = chunk.offsets[first : first + _BLOCK + 1]
        n = len(offsets) - 1
        plain = _PLAIN[chunk.data[offsets[0] : offsets[-1]]]
        row = np.repeat(np.arange(n, dtype=np.uint32) * np.uint32(WIDTH), np.diff(offsets))
        counts = np.zeros(n * WIDTH)
        for width in (1, 2, 3):
            m = len(plain) - width + 1
            if m <= 0:
                break
            gram = plain[:m].copy()
            for k in range(1, width):
                gram = gram * np.uint32(257) + plain[k : k + m]
            slot = (gram * np.uint32(2654435761)) >> np.uint32(20)
            # a gram that runs over the end of its text is left out
            whole = (row[:m] == row[width - 1 :]) & (gram != (0x20, 0x20 * 258, 0x20 * (257 * 258 + 1))[width - 1])
            counts += np.bincount((row[:m] + slot)[whole], minlength=n * WIDTH)
        table = counts.reshape(n, WIDTH)
        out[first : first + n] = np.sqrt(table / np.maximum(table.sum(1, keepdims=True), 1))
    return out


def has_letter(chunk: Chunk) -> np.ndarray:
    """Whether each text has a letter of any script."""
    ascii_letter = (LOWER[chunk.data] >= 0x61) & (LOWER[chunk.data] <= 0x7A)
    total = np.concatenate([[0], np.cumsum(ascii_letter)])
    found = total[chunk.offsets[1:]] > total[chunk.offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(chunk.offsets) > 0)):
        text = chunk.data[chunk.offsets[i] : chunk.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(c.isalpha() for c in text)
    return found


def learn_from_ngrams(documents: DataFrame, labels: DataFrame, key: str, label: str, size: int, fit: Callable[[np.ndarray, np.ndarray], Model]) -> Model:
    """What ``fit`` makes of the n-gram shares and labels of some ``size`` documents with letters, every label among them.

    It runs in a task, so that only the finished model comes to the driver.
    """

    def measure(chunk: Chunk) -> list:
        return [[row.astype(np.float16).tobytes() for row in ngram_shares(chunk)], has_letter(chunk)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema).to_pandas().sort_values(["label", "x"])
        x = np.frombuffer(b"".join(rows.x), np.float16).astype(np.float32).reshape(len(rows), WIDTH)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(x, rows.label.to_numpy()))])], ["model"])

    sample = map_texts(sample_of_each_label(documents, labels, key, label, size), "x binary, letters boolean", measure, ["label"]).where("letters").drop("letters")
    schema = to_arrow_schema(sample.schema)
    found = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found.model) if found else fit(np.empty((0, WIDTH), np.float32), np.empty(0, object))


def row_weights(names: np.ndarray) -> np.ndarray:
    """Weights, 1 on average, by which a label with few rows counts like one with half an even share, so that it is learned too."""
    labels, which, counts = np.unique(names.astype(str), return_inverse=True, return_counts=True)
    weight = np.maximum(1, len(names) / (2 * max(len(labels), 1)) / counts)[which]
    return weight / weight.mean() if len(names) else weight


def fit_logistic(x: np.ndarray, y: np.ndarray, row_weight: np.ndarray, steps: int = 300, rate: float = 4.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of independent logistic classifiers, one for each 0/1 column of ``y``; the last row is the bias."""
    row_weight = row_weight.astype(np.float32)[:, None]
    x = np.column_stack([x, np.full(len(x), 0.5, np.float32)])
    y = y.astype(np.float32)
    weights = np.zeros((x.shape[1], y.shape[1]), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(steps):
        error = row_weight * (y - 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))
        speed = 0.9 * speed + x.T @ error / len(x) - decay * weights
        weights += rate * speed
    return weights


def margins(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + 0.5 * weights[-1]
