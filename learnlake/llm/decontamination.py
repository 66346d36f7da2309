"""Finding and removing benchmark passages in a training corpus.

Words are runs of ASCII letters (in any case), digits and non-ASCII
characters.  Each benchmark item gives its windows of ``WINDOW`` words, or one
shorter window if it has fewer.  Every task indexes its documents shard by
shard with an FM-index and looks up all windows in it.  Stretches of words
that no window could match, because they hold too few benchmark words in a
row, stay out of the index.

The benchmark reaches the tasks in blocks of bounded size, one after the other,
each with a pass of its own over the documents.  Between passes the documents
and their hits so far lie in the shared folder, so neither the plan nor what the
driver holds grows with the benchmark.

Defined cases: a null, empty or wordless text has no words and no hits; an
item without words has no window; equal items are found alike.  Hits by an
item with a null id count but name no item.  An empty benchmark hits nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.fm_index import FMIndex
from learnlake.llm.text_bytes import LOWER, WORD, Chunk, StretchHash, free_name, map_texts, per_text, runs
from learnlake.session import ensure_checkpoint_dir

WINDOW = 10
# Benchmark words sent to the tasks at once (8 bytes each, some 80 with their windows).
BLOCK_WORDS = 1_000_000
# Bytes of text in a shard of the index.
SHARD_BYTES = 1 << 20


def words_of(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and case-blind hashes of the words."""
    plain = LOWER[chunk.data]
    starts, ends = runs(WORD[plain], chunk.offsets)
    return starts, ends, StretchHash(plain)(starts, ends)


@dataclass
class Phrases:
    """The distinct windows of some benchmark items, as numbers of words, and which items have them."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    owner_starts: np.ndarray
    owners: np.ndarray
    names: list[str | None]

    @classmethod
    def of(cls, items: list[tuple[str | None, np.ndarray]], window: int) -> Phrases:
        vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *[words for _, words in items]]))
        table, owner = [], []
        for number, (_, words) in enumerate(items):
            ids = np.searchsorted(vocabulary, words) + 2
            width = min(window, len(ids))
            if width:
                cut = np.lib.stride_tricks.sliding_window_view(ids, width)
                table.append(np.pad(cut, ((0, 0), (window - width, 0))))
                owner.append(np.full(len(cut), number))
        if not table:
            return cls(vocabulary, np.zeros((0, window), np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64), [])
        windows, which = np.unique(np.concatenate(table), axis=0, return_inverse=True)
        which = which.ravel()
        order = np.argsort(which, kind="stable")
        starts = np.searchsorted(which[order], np.arange(len(windows) + 1))
        return cls(vocabulary, windows, (windows > 0).sum(1), starts, np.concatenate(owner)[order], [name for name, _ in items])

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the words from 2 on; 1 for all that the benchmark lacks."""
        coarse = np.zeros(1 << 20, bool)
        coarse[self.vocabulary >> np.uint64(44)] = True
        maybe = np.flatnonzero(coarse[hashes >> np.uint64(44)])
        at = np.searchsorted(self.vocabulary, hashes[maybe])
        at[at == len(self.vocabulary)] = 0
        found = self.vocabulary[at] == hashes[maybe]
        out = np.ones(len(hashes), np.int64)
        out[maybe[found]] = at[found] + 2
        return out


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its count."""
    skipped = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else counts
    return np.arange(counts.sum()) + np.repeat(starts - skipped, counts)


def find(chunk: Chunk, phrases: Phrases) -> list:
    """For each text: number of words, its hit spans, and the items that hit it."""
    n = len(chunk)
    starts, ends, hashes = words_of(chunk)
    first_word = np.searchsorted(starts, chunk.offsets)
    n_words = np.diff(first_word)
    spans: list[list] = [[] for _ in range(n)]
    items: list[list] = [[] for _ in range(n)]
    if not len(phrases.windows) or not len(hashes):
        return [n_words, spans, items]
    symbols = phrases.symbols(hashes)
    begin, end = runs(symbols > 1, first_word)
    long = end - begin >= phrases.lengths.min()
    begin, size = begin[long], (end - begin)[long]
    if not len(begin):
        return [n_words, spans, items]
    # each stretch is followed by a 1, which no window has
    word = _ranges(begin, size + 1)
    sequence = symbols[np.minimum(word, len(symbols) - 1)]
    sequence[np.cumsum(size + 1) - 1] = 1
    index = FMIndex(sequence)
    low, high = index.search(phrases.windows, phrases.lengths)
    count = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(count)), count)
    at = word[index.locate(_ranges(low, count))]

    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + phrases.lengths[which], -1)
    span_start, span_end = runs(np.cumsum(change[:-1]) > 0, first_word)
    for text, a, b in zip(np.searchsorted(first_word, span_start, "right") - 1, span_start, span_end, strict=True):
        base = chunk.offsets[text]
        spans[text].append({"first": int(a - first_word[text]), "last": int(b - 1 - first_word[text]),
                            "begin": int(starts[a] - base), "end": int(ends[b - 1] - base)})
    text_of = np.searchsorted(first_word, at, "right") - 1
    owners = phrases.owner_starts[which + 1] - phrases.owner_starts[which]
    pairs = np.unique(np.stack([np.repeat(text_of, owners), phrases.owners[_ranges(phrases.owner_starts[which], owners)]], 1), axis=0)
    for text, owner in pairs:
        if phrases.names[owner] is not None:
            items[text].append(phrases.names[owner])
    return [n_words, spans, items]


def _hash_words(chunk: Chunk) -> list:
    starts, _, hashes = words_of(chunk)
    return [[part.tobytes() for part in np.split(hashes, np.searchsorted(starts, chunk.offsets[1:-1]))], per_text(starts, chunk.offsets)]


def _search(documents: DataFrame, benchmark: DataFrame, item_key: str, keep: list[str], window: int, block_words: int,
            added: str, finish: Callable[[Chunk, list], list]) -> DataFrame:
    """The ``keep`` columns with those that ``finish`` makes of each text and all its hits (see ``find``)."""
    hashed = map_texts(benchmark.select(F.col(item_key).cast("string").alias("item"), "text"), "words binary, n long", _hash_words, keep=["item"])
    blocks = max(1, -(-(hashed.agg(F.sum("n")).first()[0] or 0) // block_words))
    earlier, later = free_name("_earlier", documents.columns), free_name("_later", documents.columns)
    hits = "array<struct<first:long,last:long,begin:long,end:long>>"
    found = documents.select(*keep, *({"text"} - set(keep)))
    for block in range(blocks):
        rows = hashed.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).select("item", "words").collect()
        phrases = Phrases.of([(row.item, np.frombuffer(row.words, np.uint64)) for row in rows], window)

        def look(chunk: Chunk, phrases=phrases, block=block) -> list:
            n_words, spans, items = find(chunk, phrases)
            if block:
                for text, before in enumerate(chunk.rows.column(earlier).to_pylist()):
                    spans[text] = before["hits"] + spans[text]
                    items[text] = before["items"] + items[text]
            return [n_words, spans, items]

        if block + 1 < blocks:
            carry = lambda chunk, look=look: [[{"hits": h, "items": i} for h, i in zip(*look(chunk)[1:], strict=True)]]
            ensure_checkpoint_dir(documents.sparkSession)
            found = map_texts(found, f"{later} struct<hits:{hits},items:array<string>>", carry, chunk_bytes=SHARD_BYTES)
            found = found.drop(earlier).withColumnRenamed(later, earlier).checkpoint()
    kept = [*keep, *({earlier} & set(found.columns))]
    return map_texts(found, added, lambda chunk: finish(chunk, look(chunk)), kept, SHARD_BYTES).drop(earlier)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, item_key: str = "item_id", keep: list[str] | None = None,
                   window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``keep`` columns (all by default) with ``n_words``, ``hits`` and ``items``.

    ``hits`` are spans of words that a window covers, with the numbers of
    their first and last word and their byte range; those of different blocks
    may overlap.  ``items`` are the ids, as sorted text, of the items found.
    """
    added = "n_words long, hits array<struct<first:long,last:long,begin:long,end:long>>, items array<string>"
    found = _search(documents, benchmark, item_key, documents.columns if keep is None else keep, window, block_words, added, lambda chunk, hits: hits)
    return found.withColumn("items", F.array_sort(F.array_distinct("items")))


def hit_words(hits: str = "hits"):
    """Number of words in the union of the spans."""
    covered = F.transform(hits, lambda s: F.sequence(s["first"], s["last"]))
    return F.size(F.array_distinct(F.flatten(covered))).cast("long")


def _without(text: str, hits: list[dict]) -> str:
    raw, parts, at = text.encode(), [], 0
    for hit in sorted(hits, key=lambda h: h["begin"]):
        parts.append(raw[at : max(at, hit["begin"])])
        at = max(at, hit["end"])
    return b"\n".join([*parts, raw[at:]]).decode()


def remove_passages(documents: DataFrame, benchmark: DataFrame, item_key: str = "item_id", window: int = WINDOW,
                    block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents without the benchmark's passages, a line break in place of each; texts left without a word go."""

    def cut(chunk: Chunk, found: list) -> list:
        n_words = found[0]
        texts, emptied = chunk.rows.column(0).to_pylist(), np.zeros(len(chunk), bool)
        for i, hits in enumerate(found[1]):
            if hits:
                texts[i] = _without(texts[i], hits)
                covered = np.zeros(n_words[i], bool)
                for hit in hits:
                    covered[hit["first"] : hit["last"] + 1] = True
                emptied[i] = covered.all()
        return [texts, emptied]

    emptied = free_name("_emptied", documents.columns)
    keep = [c for c in documents.columns if c != "text"]
    return (_search(documents, benchmark, item_key, keep, window, block_words, f"text string, {emptied} boolean", cut)
            .where(f"not {emptied}").select(*documents.columns))
