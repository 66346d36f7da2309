"""Text quality rules, judged for each document and for the host it came from.

A host whose documents often fail the rules is dropped whole.  Small hosts
give noisy rates, so each rate is drawn towards the corpus mean by a beta
prior fitted to the spread of the rates over all hosts.

Everything is built from Spark's own functions.  The measures are taken once
and written to the shared folder; hosts and verdicts come from those.

Defined cases: a null, empty or blank text has no words and fails.  Words are
separated by blanks, tabs and line breaks.  A document without a host is
judged on its own.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.session import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 0.2
# A host goes when more of its documents than this are expected to fail.
MAX_HOST_RATE = 0.5


def _repeated_words(windows: str) -> Column:
    """Words inside windows whose hash occurs twice or more.

    Equal hashes are neighbours once sorted; their places, sorted again, give
    the covered words without counting overlaps twice.
    """
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def places(ordered: Column) -> Column:
        twin = lambda x, k: (x["h"] == F.get(ordered, k - 1)["h"]) | (x["h"] == F.get(ordered, k + 1)["h"])
        return F.sort_array(F.transform(F.filter(ordered, twin), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
        step = lambda a, i: F.struct(i.alias("last"), (a["words"] + F.least(F.lit(WINDOW), i - a["last"])).alias("words"))
        return F.aggregate(at, start, step, lambda a: a["words"])

    # transform over one element binds the sorted array, which would else be built anew for each look at it
    found = F.transform(F.array(F.sort_array(placed)), lambda ordered: covered(places(ordered)))[0]
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)


def measure(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with the counts the rules use, each taken over the whole text."""
    own = "_"  # begins the names of columns needed on the way
    while any(name.startswith(own) for name in keep):
        own += "_"
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select(*keep, text.alias(f"{own}text"), F.array_remove(F.split(text, SPACES), "").alias(f"{own}words"), lines.alias(f"{own}lines"))
    hashed = split.select(
        *keep,
        F.size(f"{own}words").cast("long").alias("n_words"),
        F.length(F.array_join(f"{own}words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(f"{own}text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size(f"{own}lines") - F.size(F.array_distinct(f"{own}lines"))).cast("long").alias("n_dup_lines"),
        F.transform(f"{own}words", lambda w: F.xxhash64(w)).alias(f"{own}hashes"))
    first = F.when(F.size(f"{own}hashes") >= WINDOW, F.sequence(F.lit(0), F.size(f"{own}hashes") - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(first, lambda i: F.xxhash64(*[F.get(f"{own}hashes", i + k) for k in range(WINDOW)]))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    return hashed.select(*keep, *names, windows.alias(f"{own}windows")).select(
        *keep, *names, _repeated_words(f"{own}windows").cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MAX_REPEATED) * F.col("n_words"))


def host_rates(judged: DataFrame, host: str) -> DataFrame:
    """Documents, failures and the shrunk failure rate of each host."""
    hosts = (judged.where(F.col(host).isNotNull()).groupBy(host)
             .agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")))
    rate = F.col("failures") / F.col("documents")
    row = hosts.agg((F.sum("failures") / F.sum("documents")).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean = min(max(row["mean"] or 0.0, 1e-6), 1 - 1e-6)
    # the beta distribution with this mean and variance; at least as weak as one document, at most as strong as 1000
    strength = min(max(mean * (1 - mean) / max(row["spread"] or 0.0, 1e-9) - 1, 1.0), 1000.0)
    return hosts.withColumn("host_rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength))


def judge(documents: DataFrame, host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns with the measures, ``base_failed``, the host's ``host_rate`` and ``kept``."""
    ensure_checkpoint_dir(documents.sparkSession)
    added = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate", "kept"}
    keep = [c for c in (documents.columns if keep is None else keep) if c.lower() not in added and c != host]
    judged = measure(documents, [*keep, host]).withColumn("base_failed", base_failed()).checkpoint()
    rates = host_rates(judged, host).select(host, "host_rate")
    good = F.coalesce(F.col("host_rate") <= MAX_HOST_RATE, F.lit(True))
    return judged.join(rates, host, "left").withColumn("kept", ~F.col("base_failed") & good)
