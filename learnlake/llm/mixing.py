"""Mixing documents so that domains get their target weights.

A softmax-like classifier, fitted on rows of a labelled table, gives every
document a belief over the domains.  Each document then gets a rate, the
number of times it is expected in the mix.  The rates minimize the squared
relative error between the expected tokens of each domain and its target.
They are found by projected gradient descent: every step is one aggregation
over the corpus, and a document's rate follows from its beliefs and the
errors of all steps, so nothing but the errors passes through the driver.
A step is scaled by how much text of a domain can still move.  Steps go on
until all targets are met or nothing more is gained; the log then says what
was reached.

Defined cases: a null or blank text has no tokens, keeps the lowest rate
allowed or 1, whichever is higher, and moves no total.  Equal texts get equal rates.  Domains in
``targets`` that the labelled table lacks can't be reached and are left out;
without any labelled row all rates are 1.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.llm.ngrams import fit_logistic, learn_from_ngrams, margins, ngram_shares, row_weights
from learnlake.llm.text_bytes import SPACE, Chunk, map_texts, per_text, runs
from learnlake.session import ensure_checkpoint_dir

# Labelled documents to learn from.
SAMPLE_SIZE = 3000
# Stop once every domain is this close to its target, as a share of it.
TOLERANCE = 0.002
# Targets may be out of reach: stop when so many steps together take off less than this share of the squared error.
PATIENCE = 10
LEAST_GAIN = 0.02
# Without given targets, domains weigh as their share to this power: rare ones gain.
FLATTEN = 0.7

log = logging.getLogger(__name__)


@dataclass
class DomainModel:
    domains: list[str]
    weights: np.ndarray

    def beliefs(self, chunk: Chunk) -> list:
        words = per_text(runs(~SPACE[chunk.data], chunk.offsets)[0], chunk.offsets)
        if len(self.domains) < 2:
            return [words, [[1.0] * len(self.domains)] * len(chunk)]
        p = 1 / (1 + np.exp(-np.clip(margins(ngram_shares(chunk), self.weights), -30, 30))) + 1e-9
        return [words, list((p / p.sum(1, keepdims=True)).astype(float))]


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "lang",
          sample_size: int = SAMPLE_SIZE) -> DomainModel:
    """Fit on some ``sample_size`` documents that ``labels`` puts into a domain; every domain is among them."""

    def fit(x: np.ndarray, names: np.ndarray) -> DomainModel:
        domains = sorted(set(names))
        return DomainModel(domains, fit_logistic(x, np.array(names)[:, None] == np.array(domains)[None], row_weights(names)) if domains else np.zeros((1, 0)))

    return learn_from_ngrams(documents, labels, key, label, sample_size, fit)


def _rate(errors: list[list[float]], lowest: float) -> Column:
    """A document's rate after steps against the errors, each followed by the projection."""
    if not errors:
        return F.lit(max(1.0, lowest))
    steps = F.expr("array(" + ", ".join("array(" + ", ".join(f"{e!r}D" for e in step) + ")" for step in errors) + ")")
    slope = lambda step: F.aggregate(F.zip_with("belief", step, lambda p, e: p * e), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(steps, F.lit(max(1.0, lowest)), lambda rate, step: F.greatest(F.lit(float(lowest)), rate - slope(step)))


def mixing_rates(documents: DataFrame, model: DomainModel, targets: dict[str, float] | None = None, lowest: float = 0.0,
                 keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns with ``n_tokens``, ``belief`` (in the order of the model's domains) and ``rate``.

    ``targets`` are weights of domains.  The mix has as many tokens as the
    corpus, or, if ``lowest`` is 1 or more, as many as it takes for every
    domain to have at least what that rate gives it.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = map_texts(documents, "n_tokens long, belief array<double>", model.beliefs, keep)
    if not model.domains:
        return known.withColumn("rate", F.lit(max(1.0, lowest)))
    # Beliefs, not texts, are what the steps read again.
    slim = known.select("n_tokens", "belief").where("n_tokens > 0") if keep is None else known
    slim = slim.checkpoint()
    tokens = [F.col("n_tokens") * F.element_at("belief", k + 1) for k in range(len(model.domains))]

    def totals(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and its tokens in documents whose rate can still fall."""
        rated = slim.withColumn("_rate", rate)
        row = rated.agg(*[F.sum(t * F.col("_rate")) for t in tokens], *[F.sum(F.when(F.col("_rate") > lowest, t)) for t in tokens]).first()
        reached, free = np.array([x or 0.0 for x in row]).reshape(2, -1)
        return reached, free

    start, _ = totals(F.lit(1.0))
    if start.sum() <= 0:
        return (known if keep is None else slim).withColumn("rate", F.lit(max(1.0, lowest)))
    weight = np.array([targets.get(d, 0.0) for d in model.domains]) if targets else (start / start.sum()) ** FLATTEN
    weight = weight / weight.sum()
    budget = start.sum() if lowest < 1 else max(lowest * start[weight > 0] / weight[weight > 0])
    goal = weight * budget
    close = TOLERANCE * np.where(goal > 0, goal, 0.01 * budget)
    errors: list[list[float]] = []
    losses: list[float] = []
    while True:
        reached, free = totals(_rate(errors, lowest))
        miss = reached - goal
        losses.append(float(np.square(miss / np.maximum(start, 1)).sum()))
        met = bool((np.abs(miss) <= close).all())
        if met or len(losses) > PATIENCE and losses[-1] > (1 - LEAST_GAIN) * losses[-1 - PATIENCE]:
            break
        errors.append((miss / np.maximum(np.where(miss > 0, free, start), 1)).tolist())
    log.log(logging.INFO if met else logging.WARNING, "mix after %d steps, expected tokens / target: %s", len(errors),
            ", ".join(f"{d} {a:.0f} / {b:.0f}" for d, a, b in zip(model.domains, reached, goal, strict=True)))
    return (known if keep is None else slim).withColumn("rate", _rate(errors, lowest))


def draw(rated: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every document as often as its rate says, the fraction decided by a hash of the key; helper columns go."""
    chance = F.pmod(F.xxhash64(F.lit("mix"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("rate") + chance).cast("int")
    often = rated.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
    return often.drop("_copy", "n_tokens", "belief", "rate")
