"""Column helpers: rounding, labels, encodings and JSON body parsing."""

from pyspark.sql import functions as F

from learnlake.functions import body as B
from learnlake.functions.text import initial, plain_number, safe_name, status_label, uri_component
from learnlake.functions.time import as_of_lit, due_label, progress_pct


def test_progress_rounds_half_up_exactly(spark):
    pairs = [(1, 8, 13), (29, 200, 15), (2, 3, 67), (5, 4, 125), (3, 0, 0), (0, 12, 0)]
    df = spark.createDataFrame([(d, t) for d, t, _ in pairs], "d int, t int")
    got = [r[0] for r in df.select(progress_pct(F.col("d"), F.col("t"))).collect()]
    assert got == [p for _, _, p in pairs]


def test_due_labels(spark):
    hours = [(36 * 60, "Due in 2 days"), (35 * 60 + 59, "Due tomorrow"), (12 * 60, "Due tomorrow"),
             (11 * 60 + 59, "Due today"), (-12 * 60, "Due today"), (-(12 * 60 + 1), "Was due 19 Jan 2024")]
    df = spark.createDataFrame([(m,) for m, _ in hours] + [(None,)], "m int")
    as_of = as_of_lit("2024-01-20 00:00:00")
    due = F.when(F.col("m").isNotNull(), as_of + F.make_dt_interval(F.lit(0), F.lit(0), F.col("m")))
    got = [r[0] for r in df.select(due_label(due, as_of)).collect()]
    assert got == [label for _, label in hours] + ["—"]


def test_text_helpers(spark):
    df = spark.createDataFrame([("85.5000", "a b!'()~*+é", "my file😀.pdf")], "n string, s string, f string")
    r = df.select(plain_number(F.col("n").cast("decimal(18,4)")), plain_number(F.lit(100).cast("decimal(18,4)")),
                  uri_component(F.col("s")), safe_name(F.col("f"))).first()
    assert tuple(r) == ("85.5", "100", "a%20b!'()~*%2B%C3%A9", "my_file_.pdf")


def test_initials_and_status_labels(spark):
    df = spark.createDataFrame([("  ännie", "past_due"), ("  ", ""), (None, None)], "name string, status string")
    assert [tuple(r) for r in df.select(initial(F.col("name")), status_label(F.col("status"))).collect()] == [("Ä", "Past_due"), ("S", ""), ("S", None)]


def test_form_text_loses_the_space_around_it(spark):
    df = spark.createDataFrame([(" \t a b\u00a0\n",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(B.trimmed(F.col("s"))).collect()] == ["a b", "", None]


def test_body_values_keep_their_json_types(spark):
    bodies = [
        '{"a": 6699279218266331389, "n": "15", "d": "499.00", "x": 12.5, "t": true, "s": "true", "z": null}',
        '{"a": 1',
        '[1, 2]',
        '{"a": 1} trailing',
        None,
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string").withColumn("v", B.parse_body(F.col("body")))
    rows = df.select(
        F.col("v").isNotNull(), B.integer(F.col("v"), "a"), B.integer(F.col("v"), "n"), B.number(F.col("v"), "d"),
        B.integer(F.col("v"), "x"), B.boolean(F.col("v"), "t"), B.boolean(F.col("v"), "s"),
        B.present(F.col("v"), "z"), B.is_null(F.col("v"), "z"), B.present(F.col("v"), "missing"),
        B.body_problem(F.col("body")),
    ).collect()
    first = rows[0]
    assert first[0] is True and first[1] == 6699279218266331389 and first[2] == 15
    assert float(first[3]) == 499.0 and first[4] is None and first[5] is True and first[6] is None
    assert first[7] is True and first[8] is True and first[9] is False and first[10] is None
    assert [r[0] for r in rows[1:]] == [False, False, False, False]
    assert [r[10] for r in rows[1:]] == ["malformed", "not an object", "not an object", "null body"]


def test_path_target_id(spark):
    df = spark.createDataFrame([("/api/x/123/grade",), ("/rest/profiles?id=eq.42",), ("/api/xp",)], "p string")
    assert [r[0] for r in df.select(B.path_id(F.col("p"))).collect()] == [123, 42, None]


def test_labels_in_a_zone(spark):
    from learnlake.functions.time import date_label, datetime_label, long_date_label

    df = spark.createDataFrame([("2024-01-19 20:00:00",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    r = df.select(date_label(F.col("t")), date_label(F.col("t"), "Asia/Kolkata"),
                  datetime_label(F.col("t"), "Asia/Kolkata"), long_date_label(F.col("t"))).first()
    assert tuple(r) == ("19 Jan 2024", "20 Jan 2024", "20 Jan, 1:30", "19 January 2024")


def test_lookup_counts_matches(spark):
    from learnlake.operators.people import lookup

    keys = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k long")
    table = spark.createDataFrame([(1,), (3,), (3,)], "id long")
    got = {r.k: (r.matches, r.verdict) for r in lookup(keys, "k", table).collect()}
    assert got == {1: (1, "one"), 2: (0, "none"), 3: (2, "many")}
