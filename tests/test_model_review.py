"""Calibrated scores, intervals of metrics, and what people should label or check next."""

import math
import random

import pytest
from pyspark.sql import functions as F

from polarity import jobs
from polarity.operators import requests
from polarity.operators.review import labelling_queue
from polarity.operators.scoring import with_positive_probability
from polarity.plans.calibration import calibrate, calibration_report, fit_calibration
from polarity.sources.tables import read_table

SCORED = "label int, score double, prediction int"


def scored_rows(n, seed=5):
    draw = random.Random(seed)
    scores = [round(draw.random(), 2 + i % 3) for i in range(n)]
    return [(int(draw.random() < s * s), s, int(s > 0.5)) for s in scores]


def nearest_rising(rows):
    """The rising means by score that are nearest to the labels: the least of the greatest means around each."""
    scores = sorted({s for _, s, _ in rows})
    sums = [[sum(y for y, s, _ in rows if s == x), sum(s == x for _, s, _ in rows)] for x in scores]

    def mean(i, j):
        return sum(a for a, _ in sums[i : j + 1]) / sum(b for _, b in sums[i : j + 1])

    return {x: max(min(mean(i, j) for j in range(at, len(scores))) for i in range(at + 1)) for at, x in enumerate(scores)}


def test_calibration_is_the_nearest_rising_function(spark):
    rows = [(y, round(s, 1), p) for y, s, p in scored_rows(300)] + scored_rows(25, 8)
    held_out = spark.createDataFrame(rows, SCORED).repartition(3)
    fitted = fit_calibration(held_out)
    expected = nearest_rising(rows)
    asked = spark.createDataFrame([(s,) for s in expected] + [(None,), (-1.0,), (2.0,)], "raw_probability double")
    found = {r.raw_probability: r.calibrated_probability for r in calibrate(fitted, asked).collect()}
    assert found[None] is None
    assert all(found[s] == pytest.approx(value, abs=1e-9) for s, value in expected.items())
    assert found[-1.0] == found[min(expected)] and found[2.0] == found[max(expected)]
    report = calibration_report(fitted, held_out).first()
    assert report.held_out_rows == len(rows) and report.squared_difference_after <= report.squared_difference_before
    assert sum(found[s] for _, s, _ in rows) == pytest.approx(sum(y for y, _, _ in rows))


def test_calibration_needs_held_out_rows(spark):
    with pytest.raises(ValueError):
        fit_calibration(spark.createDataFrame([(1, None, None)], SCORED))


def test_calibrated_requests(spark, small):
    found = jobs.calibrated_scores(spark, small).collect()
    assert len(found) == read_table(spark, small, "scoring_requests").select("request_id").distinct().count()
    known = sorted((r.raw_probability, r.calibrated_probability) for r in found if r.raw_probability is not None)
    assert all(r.calibrated_probability is None for r in found if r.raw_probability is None)
    assert all(a <= b + 1e-12 for (_, a), (_, b) in zip(known, known[1:])) and 0 <= known[0][1] <= known[-1][1] <= 1


def test_labelling_queue_equals_a_choice_by_hand(spark, small):
    model = jobs.saved_model(spark, small)
    deduped = requests.prepare_requests(requests.dedup_requests(read_table(spark, small, "scoring_requests")))
    # Texts that several requests share, some without a text or an hour.
    short = F.when(F.col("request_id") % 11 == 0, "").when(F.col("request_id") % 3 == 0, F.substring("clean_text", 1, 3)).otherwise(F.col("clean_text"))
    asked = deduped.withColumns({"clean_text": short, "hour": F.when(F.col("request_id") % 7 > 0, F.col("hour"))}).checkpoint()
    labelled = asked.where("request_id % 5 = 0").select("clean_text")
    known = {r.clean_text for r in labelled.collect()}
    first = {}
    for r in sorted(with_positive_probability(model, asked).collect(), key=lambda r: (r.received_at, r.request_id)):
        if r.p_positive is not None and r.clean_text and r.clean_text not in known:
            first.setdefault(r.clean_text, r)
    expected = set()
    for channel in {r.channel for r in first.values()}:
        ranked = sorted((r for r in first.values() if r.channel == channel), key=lambda r: (abs(r.p_positive - 0.5), r.request_id))
        expected |= {(channel, rank, r.request_id, r.clean_text) for rank, r in enumerate(ranked[:4], 1)}
    found = labelling_queue(model, asked.repartition(5), labelled, 4).collect()
    assert {tuple(r)[:4] for r in found} == expected and len(found) == len(expected)


def test_mislabelled_posts_are_found(spark, small):
    found = jobs.find_mislabelled_posts(spark, small)
    rows = found.collect()
    assert len({(r.id, r.clean_text, r.label) for r in rows}) == len(rows) > 0
    assert all(0 <= r.label_probability <= 1 and r.suspect == (r.label_probability < 1 - 0.7) for r in rows)
    # The two labels of one text are judged by the same model, whatever the copies say.
    fewer = jobs.find_mislabelled_posts(spark, small, threshold=0.8).where("suspect")
    assert fewer.join(found.where("suspect"), ["id", "clean_text", "label"], "left_anti").count() == 0
