"""Rules, token counts and web archives against plain versions and round trips."""

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from learnlake.llm import host_rules, token_counts, warc


def plain_measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rules_equal_a_plain_version(spark, odd_dir):
    rng = np.random.default_rng(2)
    texts = [None, "", " \t", "a b c d e a b c d e", "x " * 30, "  \u0085 \x1c", "a\n\n a\n a\nb\n", "€ß #<>|" * 9, "a b c d", "w " * 40_000]
    texts += ["".join(rng.choice(["a", "b", " ", "\n", "\r", "$", "é "], 300)) for _ in range(60)]
    rows = [(i, t, "h") for i, t in enumerate(texts)]
    rows += [(1000 + r.doc_id, r.text, r.source) for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(300).collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"kept": F.lit(1), "_text": F.lit(1)})
    got = host_rules.judge(docs).toPandas().set_index("doc_id")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for key, text, _ in rows:
        assert tuple(got.loc[key, columns]) == plain_measures(text), key
    assert (got.base_failed == ((got.n_words < 10) | (100 * got.n_repeat_words > 20 * got.n_words))).all()


def test_bad_hosts_go_and_small_ones_get_the_benefit_of_the_doubt(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [("bad", "spam")] * 60 + [("bad", good)] * 5 + [("good", good)] * 90 + [("small", "spam"), ("small", good), (None, good), (None, None)]
    rows += [(f"h{i}", good) for i in range(40)]
    kept = {}
    for row in host_rules.judge(spark.createDataFrame(rows, "source string, text string")).collect():
        kept[row.source] = kept.get(row.source, 0) + row.kept
    assert [kept[host] for host in ("bad", "good", "small", None, "h7")] == [0, 90, 1, 1, 1]
    assert host_rules.judge(spark.createDataFrame([], "source string, text string")).count() == 0


def test_token_counts_equal_the_tokenizer_library(spark, sf_dir):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "   a", "<s> </s> <unk> <0x0A>", "x².y ². 5².", "▁a ▁", "日本語テキスト 😀😀", "\x00\x01", "a\t\tb\r\n\n c", "aaaa" * 500, "  " * 60, "é́ ﬁ", "don't stop!!! ...---"]
    texts += [r.text for r in spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).limit(300).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_counts.count_tokens(docs, path, keep=["doc_id"], limit=500).collect():
        text = texts[r.doc_id] or ""
        n = len(library.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 500), r.doc_id


def test_pages_survive_the_round_trip(spark):
    html = ["<p>é</p>", None, "", "x" * 200_000, "WARC/1.1\r\n\r\n", "<p>é</p>", None, "x" * 200_000]
    rows = [(10 - i, None if i == 2 else f"http://a/{i}\r\nX: y", h) for i, h in enumerate(html)] + [(None, "u", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("first", F.lit(0))
    read = warc.read_archives(warc.archives(warc.mark_revisits(pages), archive_bytes=300)).collect()
    assert len(read) == len(rows) and all(r.intact for r in read)
    got = {r.page_id: r for r in read}
    first = {}
    for page, _, text in reversed(rows[:-1]):
        first.setdefault(text or "", page)
    for page, _, text in rows:
        raw, answer = (text or "").encode(), page is None or first[text or ""] == page
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(raw), warc.sha1(raw))
        assert (got[page].record_type, got[page].refers_to) == (("response", None) if answer else ("revisit", first[text or ""]))
        assert got[page].html == (raw.decode() if answer else None)
    assert warc.read_archives(warc.archives(warc.mark_revisits(pages.limit(0)))).count() == 0


def test_damaged_archives_are_told():
    whole = warc.record(1, "u", b"abc" * 100, None) + warc.record(2, "u", b"abc" * 100, 1)
    assert [(r["page_id"], r["refers_to"], r["intact"]) for r in warc.records(whole)] == [(1, None, True), (2, 1, True)]
    assert [r["intact"] for r in warc.records(whole[:-5])] == [True, False]
