import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from polarity.functions import text
from polarity.operators.prepare import with_clean_text

# (raw text, clean text, num_exclaim, char_count, total_words)
CASES = [
    ("@Ana_1 LOVED it!!! http://x.co/a!b", "loved it", 4, 8, 2),
    ("I can't, won't", "i can t won t", 0, 13, 5),
    ("not good", "not good", 0, 8, 2),
    ("awww.so cute", "a cute", 0, 6, 2),
    ("HTTPD http rocks", "http rocks", 0, 10, 2),
    ("bob@mail.com", "bob com", 0, 7, 2),
    ("Café #Fun &amp; 2day", "caf fun amp 2day", 0, 16, 4),
    (" a\t\nbc ", "a bc", 0, 4, 2),
    ("!!!", "", 3, 0, 1),
    (None, "", None, 0, 1),
    ("@ahttp://x.y rest", "rest", 0, 4, 1),
    ("tab\x0bvertical\x0cfeed\rret", "tab vertical feed ret", 0, 21, 4),
]


def test_cleaner_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id long, text string")
    rows = {r.id: r for r in with_clean_text(df).collect()}
    for i, (_, clean, exclaim, chars, words) in enumerate(CASES):
        r = rows[i]
        assert (r.clean_text, r.num_exclaim, r.char_count, r.total_words) == (clean, exclaim, chars, words), CASES[i]


def test_steps_one_at_a_time(spark):
    df = spark.createDataFrame([("Go www.x.org @Bob_2 now!! bob@mail.com İ ß",)], "text string")
    r = df.select(
        text.lowercase_text("text").alias("lower"),
        text.strip_urls(text.lowercase_text("text")).alias("no_urls"),
        text.strip_mentions(text.strip_urls(text.lowercase_text("text"))).alias("no_mentions"),
    ).first()
    assert r.no_urls == "go   @bob_2 now!! bob@mail.com i\u0307 \u00df"
    assert r.no_mentions == "go     now!! bob .com i\u0307 \u00df"


def test_bare_http_and_at_sign_stay(spark):
    df = spark.createDataFrame([("http\tx @ y @",)], "text string")
    r = df.select(text.strip_mentions(text.strip_urls("text")).alias("t")).first()
    assert r.t == "http\tx @ y @"


def test_strip_symbols_keeps_length(spark):
    df = spark.createDataFrame([("can't 😀 é\tx",)], "text string")
    r = df.select(text.strip_symbols("text").alias("t"), F.length("text").alias("n")).first()
    assert r.t == "can t    \tx"
    assert len(r.t) == r.n


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=string.printable + "éü😀@#!&İ ", max_size=40)), min_size=1, max_size=30))
def test_cleaner_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    stepwise = text.squeeze_whitespace(
        text.strip_symbols(text.strip_mentions(text.strip_urls(text.lowercase_text("text"))))
    )
    rows = df.select(text.clean_text("text").alias("fused"), stepwise.alias("steps")).collect()
    for r in rows:
        assert r.fused == r.steps
        assert set(r.fused) <= set("abcdefghijklmnopqrstuvwxyz0123456789 ")
        assert "  " not in r.fused and r.fused == r.fused.strip()
