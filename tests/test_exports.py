import os

from pyspark.sql import functions as F

from polarity.sources.exports import export_line_faults, parse_export_lines
from polarity.sources.tables import read_posts_csv

# Export lines made up for the test: a header, good rows, and one row per fault.
LINES = [
    (1, 1, '"Target","ID","Date","flag","User","Text"'),
    (1, 2, '"4","17","Mon Apr 01 00:17:43 PDT 2024",no_query,"ann","say ""hi"", ok"'),
    (1, 3, 'x,18,d,f,bob,t'),
    (1, 4, '0,abc,d,f,cy,t'),
    (1, 5, '0,19,d,f'),
    (1, 6, '0,20,d,f,dee,t,extra'),
    (1, 7, ''),
    (1, 8, '0,21,,f,"",caf\xe9 '),
    (2, 5, '0,30,first line of a file without header,f,a,t'),
    (2, 6, '4,31,d,"k,w",eve,"a,b"'),
]


def lines_df(spark):
    rows = [(f, n, s.encode("latin-1")) for f, n, s in LINES]
    return spark.createDataFrame(rows, "file_id long, line_no int, raw binary")


def test_parse(spark):
    got = {(r.file_id, r.line_no): tuple(r)[2:] for r in parse_export_lines(lines_df(spark)).collect()}
    assert (1, 1) not in got and (2, 5) not in got and (1, 7) not in got
    assert got[(1, 2)] == (4, 17, "Mon Apr 01 00:17:43 PDT 2024", "no_query", "ann", 'say "hi", ok')
    assert got[(1, 3)] == (None, 18, "d", "f", "bob", "t")
    assert got[(1, 4)] == (0, None, "d", "f", "cy", "t")
    assert got[(1, 5)] == (0, 19, "d", "f", None, None)
    assert got[(1, 6)] == (0, 20, "d", "f", "dee", "t")
    assert got[(1, 8)] == (0, 21, None, "f", None, "caf\xe9 ")
    assert got[(2, 6)] == (4, 31, "d", "k,w", "eve", "a,b")


def test_faults(spark):
    got = {(r.file_id, r.line_no): r.reason for r in export_line_faults(lines_df(spark)).collect()}
    assert got == {
        (1, 3): "bad_target",
        (1, 4): "bad_id",
        (1, 5): "too_few_fields",
        (1, 6): "too_many_fields",
        (1, 7): "empty_line",
    }


def test_csv_files_read_like_lines(spark, tmp_path):
    for f in (1, 2):
        body = "\n".join(s for ff, _, s in sorted(LINES) if ff == f and s) + "\n"
        (tmp_path / f"export_{f}.csv").write_bytes(body.encode("latin-1"))
    from_files = read_posts_csv(spark, str(tmp_path), escape='"')
    from_lines = parse_export_lines(lines_df(spark)).drop("file_id", "line_no")
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(map(tuple, from_lines.collect()), key=repr)
    assert os.path.exists(tmp_path / "export_1.csv")
    assert from_files.where(F.col("text").contains("\xe9")).count() == 1


def _python_parse(table):
    """Brute force with Python's csv module: first line per file skipped, fields by position."""
    import csv
    import re

    def as_int(text, bits):
        if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        value = int(text)
        return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None

    first = {}
    for f, n, _ in table:
        first[f] = min(first.get(f, n), n)
    parsed, faults = {}, {}
    for f, n, raw in table:
        if n == first[f]:
            continue
        line = raw.decode("latin-1")
        if line == "":
            faults[(f, n)] = "empty_line"
            continue
        fields = next(csv.reader([line], quotechar='"', doublequote=True))
        cells = [c if c != "" else None for c in fields] + [None] * 6
        target, ident = as_int(cells[0], 32), as_int(cells[1], 64)
        parsed[(f, n)] = (target, ident, *cells[2:6])
        if len(fields) < 6:
            faults[(f, n)] = "too_few_fields"
        elif len(fields) > 6:
            faults[(f, n)] = "too_many_fields"
        elif cells[0] is not None and target is None:
            faults[(f, n)] = "bad_target"
        elif cells[1] is not None and ident is None:
            faults[(f, n)] = "bad_id"
    return parsed, faults


def test_real_lines_match_python_csv(spark, medium):
    import pyarrow.parquet as pq

    from polarity.sources.tables import table_path

    t = pq.read_table(table_path(medium, "export_lines")).to_pydict()
    table = list(zip(t["file_id"], t["line_no"], t["raw"]))
    parsed, faults = _python_parse(table)
    lines = spark.read.parquet(table_path(medium, "export_lines"))
    got = {(r.file_id, r.line_no): tuple(r)[2:] for r in parse_export_lines(lines).collect()}
    assert got == parsed
    got_faults = {(r.file_id, r.line_no): r.reason for r in export_line_faults(lines).collect()}
    assert got_faults == faults


def test_file_summary_matches_brute_force(spark, medium):
    import pyarrow.parquet as pq

    from polarity.sources.exports import export_file_summary
    from polarity.sources.tables import table_path

    t = pq.read_table(table_path(medium, "export_lines")).to_pydict()
    table = list(zip(t["file_id"], t["line_no"], t["raw"]))
    parsed, faults = _python_parse(table)
    expected = {}
    for f, n, raw in table:
        lines, first, _, _ = expected.get(f, (0, None, 0, 0))
        if first is None or n < first[0]:
            first = (n, raw.decode("latin-1"))
        expected[f] = (lines + 1, first, 0, 0)
    for f in expected:
        lines, first, _, _ = expected[f]
        header = first[1].replace('"', "").lower() == "target,id,date,flag,user,text"
        kept = sum(1 for (ff, _) in parsed if ff == f)
        bad = sum(1 for (ff, _) in faults if ff == f)
        expected[f] = (lines, header, kept, bad)
    lines = spark.read.parquet(table_path(medium, "export_lines"))
    got = {r.file_id: (r.lines, r.has_header, r.kept_rows, r.faulty_lines) for r in export_file_summary(lines).collect()}
    assert got == expected


def test_file_summary_of_made_up_lines(spark):
    from polarity.sources.exports import export_file_summary

    got = {r.file_id: tuple(r)[1:] for r in export_file_summary(lines_df(spark)).collect()}
    assert got == {1: (8, True, 6, 5), 2: (2, False, 1, 0)}
