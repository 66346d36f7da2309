"""Token counts of texts under a byte-pair vocabulary, without producing tokens.

The characters of a word start as symbols in a linked list.  A heap hands out
the adjacent pair with the best rank, which is merged, until no pair is in the
vocabulary.  The count is the number of first symbols less the merges; a
character that the vocabulary lacks counts once for each of its bytes.

Merges can't cross places that no piece of the vocabulary spans, so texts are
split there and the counts of words are remembered.

Defined cases: null and empty texts have no tokens.  A blank text does have
some.  Names of control tokens inside texts are ordinary characters.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from learnlake.llm.text_bytes import Chunk, map_texts

# Words remembered by each Python worker, and the length of the longest one.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 40
LIMIT = 4096
_MARK = "▁"
_PUNCTUATION = r"!-/:-@\[-`{-~"
_FINE = re.compile(rf" *[^ \n\t{_PUNCTUATION}]+| *[{_PUNCTUATION}]+| +|[\n\t]")
_COARSE = re.compile(r" *[^ ]+| +")


class PieceCounter(dict):
    """Counts tokens; as a dict, it maps the words met so far to their counts."""

    def __init__(self, ranks: dict[str, float]):
        """``ranks``: pieces with blanks as blanks; the lowest rank merges first."""
        super().__init__()
        self._ranks = ranks
        long = [piece for piece in ranks if len(piece) > 1]
        self._whole = any(" " in piece.lstrip(" ") for piece in long)
        self._spanning = [piece for piece in long if len(_FINE.findall(piece)) > 1]

    def __missing__(self, word: str) -> int:
        if len(word) > REMEMBERED_LENGTH:
            return self.merge(word)
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[word] = self.merge(word)
        return count

    def merge(self, word: str) -> int:
        ranks = self._ranks
        symbols: list[str | None] = list(word)
        n = len(symbols)
        count = sum(1 if c in ranks else len(c.encode()) for c in symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := word[i : i + 2]) in ranks]
        heapify(heap)
        while heap:
            _, left, pair = heappop(heap)
            right = after[left]
            # a pair is out of date once either side has merged with another
            if symbols[left] is None or right >= n or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, None
            count -= 1
            after[left] = follower = after[right]
            if follower < n:
                before[follower] = left
                joined = pair + symbols[follower]
                if joined in ranks:
                    heappush(heap, (ranks[joined], left, joined))
            leader = before[left]
            if leader >= 0:
                joined = symbols[leader] + pair
                if joined in ranks:
                    heappush(heap, (ranks[joined], leader, joined))
        return count

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = " " + text.replace(_MARK, " ")
        if self._whole:
            return self.merge(text)
        coarse = any(piece in text for piece in self._spanning)
        return sum(map(self.__getitem__, (_COARSE if coarse else _FINE).findall(text)))


@lru_cache(maxsize=1)
def piece_counter(model_file: str) -> PieceCounter:
    """A counter for a SentencePiece byte-pair model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return PieceCounter({model.id_to_piece(i).replace(_MARK, " "): -model.get_score(i)
                         for i in range(model.get_piece_size()) if not special(i)})


def count_tokens(documents: DataFrame, model_file: str, keep: list[str] | None = None, limit: int = LIMIT) -> DataFrame:
    """The ``keep`` columns (all by default) with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``model_file`` is a file on the machine that starts the job; Spark sends it to the executors.
    """
    documents.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def count(chunk: Chunk) -> list:
        counter = piece_counter(SparkFiles.get(name))
        raw, at = chunk.data.tobytes(), chunk.offsets.tolist()
        tokens = np.array([counter.count(raw[a:b].decode()) for a, b in zip(at[:-1], at[1:], strict=True)], np.int64)
        return [np.diff(chunk.offsets), tokens, tokens > limit]

    return map_texts(documents, "n_bytes long, n_tokens long, over_limit boolean", count, keep)
