import datetime as dt

from pyspark.sql import functions as F

from polarity.functions import dates
from polarity.operators.prepare import with_date_features

# (raw date, hour, dayofweek)
CASES = [
    ("Mon Apr 06 22:19:45 PDT 2009", 22, 2),
    ("Sun Jun 07 00:00:00 2009", 0, 1),
    ("Xxx Jun 06 23:59:59 UTC 2009", 23, 7),
    ("Mon Apr 06 22:19:45 +0000 2009", None, None),
    ("Mon Apr 6 22:19:45 PDT 2009", None, None),
    ("2009-04-06 22:19:45", None, None),
    ("Mon Apr 06 25:19:45 PDT 2009", None, None),
    ("Mon Feb 30 10:00:00 PDT 2009", None, None),
    ("Mon apr 06 22:19:45 PDT 2009", 22, 2),
    ("Mon Apr 01 00:17:43 PDT  2024", None, None),
    ("", None, None),
    (None, None, None),
]


def test_date_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, date string")
    rows = {r.i: r for r in with_date_features(df).collect()}
    for i, (_, hour, dow) in enumerate(CASES):
        assert (rows[i].hour, rows[i].dayofweek) == (hour, dow), CASES[i]


def test_zone_is_dropped_not_applied(spark):
    df = spark.createDataFrame([("Mon Apr 01 00:17:43 PDT 2024",)], "date string")
    r = df.select(dates.strip_timezone("date").alias("nz"), F.unix_seconds(dates.post_time("date")).alias("s")).first()
    assert r.nz == "Mon Apr 01 00:17:43 2024"
    assert r.s == int(dt.datetime(2024, 4, 1, 0, 17, 43, tzinfo=dt.timezone.utc).timestamp())


def test_session_time_zone_does_not_matter(spark):
    # 02:30 on this day does not exist in Los Angeles; the wall clock is read as UTC regardless.
    df = spark.createDataFrame([("Sun Mar 10 02:30:00 PST 2024",)], "date string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = with_date_features(df).select("hour", "dayofweek", F.unix_seconds("posted_at").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r.hour, r.dayofweek) == (2, 1)
    assert r.s == int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())


def test_default_timestamp_falls_back_only_when_missing(spark):
    arrived = dt.datetime(2024, 5, 1, 13, 45, 10, 987654)
    df = spark.createDataFrame(
        [(None, arrived), ("Wed May 01 09:00:00 PDT 2024", arrived), ("garbage", arrived)],
        "date string, received_at timestamp",
    )
    rows = df.select(dates.default_timestamp("date", F.col("received_at")).alias("t")).collect()
    assert rows[0].t == dt.datetime(2024, 5, 1, 13, 45, 10)
    assert rows[1].t == dt.datetime(2024, 5, 1, 9, 0, 0)
    assert rows[2].t is None


def python_post_time(date):
    """The date rules in plain Python: drop the zone word, squeeze whitespace, parse the piece strictly."""
    import re

    if date is None:
        return None
    no_zone = re.sub(r"(?<=:\d\d) [A-Za-z]* (?=\d)", " ", date)
    no_zone = re.sub(r"[ \t\n\x0b\f\r]+", " ", no_zone)
    piece = no_zone[4:28]
    if not re.fullmatch(r"[A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} \d{4}", piece):
        return None
    try:
        return dt.datetime.strptime(piece.title(), "%b %d %H:%M:%S %Y")
    except ValueError:
        return None


def test_dates_match_plain_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    months = st.sampled_from(["Jan", "feb", "MAR", "Apr", "Jun", "Sep", "Dec", "Foo"])
    days = st.sampled_from(["01", "6", "29", "30", "31", "00"])
    times = st.sampled_from(["00:00:00", "23:59:59", "12:30:45", "25:00:00", "10:60:00"])
    zones = st.sampled_from([" PDT ", " UTC ", " ", "  ", " +0000 ", " PDT  ", "\tPDT "])
    years = st.sampled_from(["2024", "2023", "1999", "20245", "99"])
    weekdays = st.sampled_from(["Mon ", "Xyz ", "Sun  ", ""])
    date_strings = st.builds(lambda w, m, d, t, z, y: f"{w}{m} {d} {t}{z}{y}", weekdays, months, days, times, zones, years)

    @settings(max_examples=10, deadline=None)
    @given(st.lists(st.one_of(date_strings, st.none()), min_size=1, max_size=40))
    def check(values):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, date string")
        got = {r.i: r.t for r in df.select("i", dates.post_time("date").alias("t")).collect()}
        for i, v in enumerate(values):
            assert got[i] == python_post_time(v), v

    check()


def test_years_have_four_digits(spark):
    texts = ["Mon Apr 01 00:17:43 2024", "Mon Apr 01 00:17:43 -2024", "Mon Apr 01 00:17:43 +12024"]
    rows = spark.createDataFrame([(d,) for d in texts], "d string").select(dates.parse_post_date(dates.strip_timezone("d")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False, False]


def test_usual_dates_need_no_formatter(spark):
    # Made-up dates: the first five have the usual form, though two of them name no real time.
    texts = [
        "Mon Apr 06 22:19:45 PDT 2024", "Mon Apr 06 22:19:45 2024", "Thu Feb 29 00:00:00 UTC 2024", "Wed Feb 29 00:00:00 UTC 2023",
        "Mon Apr 06 24:00:00 PDT 2024", "Mon apr 06 22:19:45 PDT 2024", "Mon Apr 06 22:19:45 PDT 0000", "Mon Apr 06 22:19:45 PDT 2024\n",
    ]
    ways = {"direct": dates.post_time("d"), "stepwise": dates.parse_post_date(dates.strip_timezone("d"))}
    both = [F.unix_seconds(time).alias(name) for name, time in ways.items()]
    rows = spark.createDataFrame([(d,) for d in texts], "d string").coalesce(1).select(F.col("d").rlike(dates.USUAL_DATE_PATTERN).alias("usual"), *both).collect()
    assert [r.usual for r in rows] == [True] * 5 + [False] * 3
    assert [r.direct for r in rows] == [r.stepwise for r in rows]
    assert [r.direct is None for r in rows[:5]] == [False, False, False, True, True]
