"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One binary classifier over letter
n-grams is fitted for each bit.  A text gets the language whose codeword
costs the least, where a bit costs the logistic loss of its classifier's
margin, weighted by how well the classifier did in training.  A runner-up
that costs nearly as little marks the text as ambiguous.

Defined cases: a null text or one without a letter is ``und`` with score 0.
Null languages aren't learned from.  With one known language every text with
letters gets it; with none, all are ``und``.  Ties go to the language that
sorts first.  Repeated rows each get their own, equal prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from learnlake.llm.ngrams import fit_logistic, has_letter, learn_from_ngrams, margins, ngram_shares, row_weights
from learnlake.llm.text_bytes import Chunk, map_texts

UNKNOWN = "und"
# Documents to learn from.
SAMPLE_SIZE = 3000
# A best language with a smaller share of the belief than this is ambiguous.
SURE = 0.6


def codewords(n: int) -> np.ndarray:
    """A row of bits for each of ``n`` languages, far apart from each other.

    Up to five languages get every way to split them in two; more get random
    splits, ten for each doubling of the number of languages.
    """
    if n <= 5:
        splits = [[s >> i & 1 for i in range(n)] for s in range(1, 1 << max(n - 1, 0))]
        return np.array(splits, int).reshape(len(splits), n).T
    rng = np.random.default_rng(n)
    width = 10 * int(np.ceil(np.log2(n)))
    while True:
        code = rng.integers(0, 2, (n, width))
        apart = (code[:, None] != code[None]).sum(2)[np.triu_indices(n, 1)].min()
        if apart >= max(1, width // 5) and (0 < code.mean(0)).all() and (code.mean(0) < 1).all():
            return code


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, chunk: Chunk) -> list:
        """Language, belief in it, and whether another is nearly as likely."""
        known = has_letter(chunk) & bool(self.languages)
        if not self.languages:
            return [[UNKNOWN] * len(chunk), np.zeros(len(chunk)), known]
        margin = margins(ngram_shares(chunk), self.weights)
        signs = 2.0 * self.code - 1
        cost = np.zeros((len(chunk), len(self.languages)))
        for bit in range(self.code.shape[1]):
            cost += self.trust[bit] * np.logaddexp(0, -margin[:, [bit]] * signs[:, bit])
        belief = np.exp(cost.min(1, keepdims=True) - cost)
        belief /= belief.sum(1, keepdims=True)
        best = belief.argmax(1)
        score = np.where(known, belief.max(1), 0.0)
        names = np.where(known, np.array(self.languages, object)[best], UNKNOWN)
        return [names.tolist(), score, known & (score < SURE)]


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "lang",
          sample_size: int = SAMPLE_SIZE) -> LanguageModel:
    """Fit on some ``sample_size`` documents that ``labels`` gives a language; every language is among them."""

    def fit(x: np.ndarray, names: np.ndarray) -> LanguageModel:
        languages = sorted(set(names))
        code = codewords(len(languages))
        y = code[[languages.index(name) for name in names]].reshape(len(names), code.shape[1])
        row_weight = row_weights(names)
        weights = fit_logistic(x, y, row_weight)
        right = np.average((margins(x, weights) > 0) == (y > 0), axis=0, weights=row_weight) if len(x) else np.zeros(code.shape[1])
        trust = np.log((right + 0.01) / (1.01 - right)).clip(0.1)
        return LanguageModel(languages, code, weights, trust)

    return learn_from_ngrams(documents, labels, key, label, sample_size, fit)


def identify(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (all by default) with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``."""
    return map_texts(documents, "lang_pred string, score double, ambiguous boolean", model.predict, keep)
