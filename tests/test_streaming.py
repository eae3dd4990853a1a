import os

import pyarrow.parquet as pq
import pytest

from polarity.operators.prepare import prepare_posts
from polarity.operators.requests import accuracy_by_day_and_channel, dedup_requests, prepare_requests
from polarity.plans.training import fit_sentiment_model
from polarity.sources.exports import parse_export_lines
from polarity.sources.tables import read_raw_posts, read_table, stop_word_list, table_path
from polarity.streaming import exports as export_stream


def land(table_file, folder, parts):
    """Writes the table's rows, in order, as ``parts`` files; returns their paths."""
    table = pq.read_table(table_file)
    n = table.num_rows
    folder.mkdir(parents=True, exist_ok=True)
    paths = []
    for k in range(parts):
        lo, hi = n * k // parts, n * (k + 1) // parts
        path = folder / f"part-{k}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def model(spark, small):
    raw = read_raw_posts(spark, table_path(small, "raw_posts"))
    words = stop_word_list(read_table(spark, small, "stop_words"))
    fitted, _ = fit_sentiment_model(prepare_posts(raw), words)
    return fitted


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_export_stream_resumes(spark, small, tmp_path):
    table = pq.read_table(table_path(small, "export_lines"))
    files = sorted(set(table.column("file_id").to_pylist()))
    source = tmp_path / "landing"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = max(1, len(files) // 2)
    for k, chunk in enumerate([files[:half], files[half:]]):
        if not chunk:
            continue
        mask = [f in set(chunk) for f in table.column("file_id").to_pylist()]
        pq.write_table(table.filter(mask), source / f"lines-{k}.parquet")
        streamed = export_stream.ingest_export_stream(spark, str(source), out, ckpt)
    batch = parse_export_lines(spark.read.parquet(str(source)))
    assert rows(streamed) == rows(batch)
    assert streamed.count() == streamed.select("file_id", "line_no").distinct().count()
