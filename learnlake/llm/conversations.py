"""Finds faults in chat conversations and mends them with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Each turn becomes one symbol, its role and first
fault, and each conversation a string of symbols.  Conversations are sorted by
that string read from its end, so those with a common ending are neighbours.
A task keeps the nodes of the current ending on a stack: the costs of mending
it from every state of the grammar are worked out once, for all conversations
that share it.

Edits and costs: keep a turn (0), give it the role user or assistant (1),
delete it (2), insert a turn without text (5).  Blank and repeated turns must
go; a truncated one that stays costs 5 more.  Of equally cheap repairs the one
whose initials (K, R, D, I) sort first is taken.

Turns are put in order by ``turn`` (nulls first), then role and text.

Defined cases: a null text counts as blank and a null role as none.  Equal
rows are repeated turns.  Rows without a conversation id form one conversation.
A conversation without turns is sound and has no edits.  Extra columns are
ignored.  One task reads a conversation's turns in order, as its digest needs,
and holds a few bytes a turn, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from learnlake.llm.text_bytes import small_batches
from learnlake.session import ensure_checkpoint_dir

REROLE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
# The states of the grammar: at the start, after the system turn, after a user's turn, after an assistant's.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
_EXPECTED = ("u", "u", "a", "u")
# Mending nothing more: what is missing is inserted.
_END = (0, 2 * INSERT, INSERT, 0)
# Characters of an ending that decide which task gets it; a task sorts by whole endings.
_ROUTE = 64
_BATCH_BYTES = 1 << 20

_SPACES = " \t\n\x0b\f\r"
_FACTS = "gaps long, blank long, duplicate long, truncated long, illegal long"
_FOUND = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _takes(state: int, initial: str) -> bool:
    """Whether a turn of this role may come next."""
    return initial == _EXPECTED[state] or (state == START and initial == "s")


@lru_cache(maxsize=1 << 16)
def _before(symbol: str, costs: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """Costs and first edits, by state, with one more turn in front of an ending.

    ``costs`` are those of the ending without their common part; the common
    part of the new ones is returned first.
    """
    options: list[dict[str, int]] = []
    for state in range(4):
        found = {"D": DELETE + costs[state]}
        if symbol != "-":
            extra = LEFT_TRUNCATED if symbol.isupper() else 0
            found["R"] = REROLE + extra + costs[_AFTER[_EXPECTED[state]]]
            if _takes(state, symbol.lower()):
                found["K"] = extra + costs[_AFTER[symbol.lower()]]
        options.append(found)
    best = [min(found.values()) for found in options]
    for _ in range(3):  # an inserted turn leaves the same turns to mend, from another state
        for state, found in enumerate(options):
            found["I"] = INSERT + best[_AFTER[_EXPECTED[state]]]
            best[state] = min(found.values())
    edits = "".join(min(edit for edit, cost in found.items() if cost == least) for found, least in zip(options, best, strict=True))
    common = min(best)
    return common, tuple(cost - common for cost in best), edits


class Endings:
    """The endings of one conversation at a time, shortest first; a common ending with the next one is kept."""

    def __init__(self) -> None:
        self._symbols = ""
        self._nodes: list[tuple[int, tuple[int, ...], str]] = [(0, _END, "")]
        self._last: tuple[int, str] = (0, "")
        self.computed = 0

    def repair(self, backwards: str) -> tuple[int, str]:
        """Least cost and edits of the conversation whose symbols, last first, are given."""
        if backwards != self._symbols:
            same = 0
            for a, b in zip(backwards, self._symbols):
                if a != b:
                    break
                same += 1
            del self._nodes[same + 1 :]
            for symbol in backwards[same:]:
                spent, costs, _ = self._nodes[-1]
                common, costs, edits = _before(symbol, costs)
                self._nodes.append((spent + common, costs, edits))
            self.computed += len(backwards) - same
            self._symbols = backwards
            self._last = self._nodes[-1][0] + self._nodes[-1][1][START], self._edits()
        return self._last

    def _edits(self) -> str:
        state, left, out = START, len(self._symbols), []
        while left:
            edit = self._nodes[left][2][state]
            out.append(edit)
            if edit == "K":
                state = _AFTER[self._symbols[left - 1].lower()]
            elif edit != "D":
                state = _AFTER[_EXPECTED[state]]
            if edit != "I":
                left -= 1
        return "".join(out) + "I" * (_END[state] // INSERT)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The symbols, last first, and the counts of every conversation in a sorted partition."""
    for key, turns in groupby(_rows(batches), itemgetter(0)):
        symbols, numbers, first, last, before = [], 0, None, None, None
        counts = {"-": 0, "=": 0, "illegal": 0, "truncated": 0}
        for _, turn, initial, symbol in turns:
            if symbol is None:  # only says that the conversation exists
                continue
            if turn is not None and turn != last:
                first, last, numbers = (turn if first is None else first), turn, numbers + 1
            if before is not None and before + initial not in ("su", "ua", "au"):
                counts["illegal"] += 1
            before = initial
            if symbol in counts:
                counts[symbol] += 1
            elif symbol.isupper():
                counts["truncated"] += 1
            symbols.append("-" if symbol == "=" else symbol)
        gaps = 0 if first is None else last - first + 1 - numbers
        yield key, "".join(reversed(symbols)), gaps, counts["-"], counts["="], counts["truncated"], counts["illegal"]


def _mend(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    endings = Endings()
    for key, backwards, *counts in _rows(batches):
        yield key, *counts, *endings.repair(backwards)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Apply each conversation's edits, which come before its turns, and hash what results."""
    for key, rows in groupby(_rows(batches), itemgetter(0)):
        found = next(rows)[1]
        state, said, line_break = START, hashlib.sha256(), ""
        for edit in found["audit"]:
            role, text = ("", "") if edit == "I" else next(rows)[2:]
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES[_EXPECTED[state]]
            said.update(f"{line_break}{role}:{text}".encode())
            state, line_break = _AFTER[role[0]], "\n"
        yield key, *[found[name] for name in _FOUND], said.hexdigest()


def _stream(rows: DataFrame, step: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    """``step`` over the rows of each partition, in their order and a few at a time."""
    types = pa.schema([pa.field(f.name, to_arrow_type(f.dataType)) for f in StructType.fromDDL(schema)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = step(batches)
        while True:
            held, size = [], 0
            for row in made:
                held.append(row)
                size += 100 + sum(len(value) for value in row if isinstance(value, str))
                if size > _BATCH_BYTES:
                    break
            if not held:
                return
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held, strict=True), types, strict=True)], schema=types)

    return rows.mapInArrow(run, schema)


def _order(turn: Column | str) -> list[Column]:
    return [F.asc_nulls_first(turn), F.col("role"), F.col("start"), F.col("digest")]


def repair_conversations(turns: DataFrame, every: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row a conversation: its faults, and the cheapest edits that make it sound.

    ``turns`` has the columns ``key``, ``turn``, ``role`` and ``text``.
    ``every`` may name, by ``key``, conversations that must be in the result
    even if they have no turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, ``illegal`` neighbours
    whose roles may not follow each other.  ``cost`` and ``audit`` tell the
    edits, and ``repaired_sha256`` is the digest of the repaired conversation,
    one ``role:text`` a line.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    small_batches(spark)
    kind = turns.schema[key].dataType.simpleString()
    said = turns.select(F.col(key).alias("conv"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    named = said.select("*", F.left("text", F.lit(64)).alias("start"),
                        F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("digest"))
    last = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    facts = named.select("conv", "turn", "role", "start", "digest", known.alias("initial"), last.alias("last"))
    if every is not None:
        facts = facts.unionByName(every.select(F.col(key).alias("conv")).distinct(), allowMissingColumns=True)
    # texts stay behind; conversations are dealt out once, and both sorts are local
    seen = F.row_number().over(Window.partitionBy("conv", "digest").orderBy(F.asc_nulls_first("turn")))
    symbol = (F.when(F.col("initial").isNull(), None).when(F.col("last") == "", "-").when(seen > 1, "=")
              .when(F.col("last").isin(".", "!", "?"), F.col("initial")).otherwise(F.upper("initial")))
    marked = facts.repartition("conv").withColumn("symbol", symbol).sortWithinPartitions("conv", *_order("turn"))
    read = _stream(marked.select("conv", "turn", "initial", "symbol"), _read, f"conv {kind}, backwards string, {_FACTS}").checkpoint()

    # conversations with the same ending meet, and a very common one is spread by id
    sorted_endings = (read.repartitionByRange(F.left("backwards", F.lit(_ROUTE)), "conv").sortWithinPartitions("backwards"))
    mended = _stream(sorted_endings, _mend, f"conv {kind}, {_FACTS}, cost long, audit string")

    applied = (mended.select("conv", F.struct(*_FOUND).alias("found"))
               .unionByName(named, allowMissingColumns=True).repartition("conv")
               .sortWithinPartitions("conv", F.col("found").isNull(), *_order("turn")))
    return _stream(applied.select("conv", "found", "role", "text"), _digest,
                   f"conv {kind}, {_FACTS}, cost long, audit string, repaired_sha256 string").withColumnRenamed("conv", key)
