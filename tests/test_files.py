"""File audits on small made-up files: content equality by line position,
null handling, ties in listing time, and the watermark standing at arrival."""

import datetime as dt

from streamtally.operators.files import late_files, late_rows_by_hour, redelivered_files
from streamtally.schemas import POSTAL_FIELDS

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _rows(spark, specs):
    """specs: (file_name, line_no, listed minute, file minute, Zipcode, City)."""
    rows = []
    for name, line, listed, made, zipcode, city in specs:
        fields = {f: None for f in POSTAL_FIELDS}
        fields.update(Zipcode=zipcode, City=city)
        rows.append((name, line, T0 + dt.timedelta(minutes=listed), T0 + dt.timedelta(minutes=made),
                     *[fields[f] for f in POSTAL_FIELDS]))
    ddl = ("file_name string, line_no int, listed_at timestamp, file_time timestamp, RecordNumber int, "
           + ", ".join(f"{f} string" for f in POSTAL_FIELDS[1:]))
    return spark.createDataFrame(rows, ddl)


def test_redelivered_files(spark):
    # Made-up files: b repeats a with a gap in line numbers; c differs only by a null;
    # d is listed together with a; e repeats a later than b.
    df = _rows(spark, [
        ("a", 1, 0, 0, "736", "X"), ("a", 2, 0, 0, "737", None),
        ("b", 1, 5, 5, "736", "X"), ("b", 4, 5, 5, "737", None),
        ("c", 1, 6, 6, "736", "X"), ("c", 2, 6, 6, "737", ""),
        ("d", 1, 0, 0, "736", "X"), ("d", 2, 0, 0, "737", None),
        ("e", 1, 9, 9, "736", "X"), ("e", 2, 9, 9, "737", None),
    ])
    got = sorted(tuple(r) for r in redelivered_files(df).collect())
    assert got == [("b", "a", 2), ("e", "a", 2)]


def test_late_files(spark):
    # Made-up files: y is produced at minute 0 but listed after x (minute 10) -> late by 9 minutes.
    df = _rows(spark, [("x", 1, 1, 10, "1", None), ("y", 1, 2, 0, "2", None), ("z", 1, 2, 20, "3", None),
                       ("w", 1, 3, 9, "4", None)])
    got = {r.file_name: r for r in late_files(df).collect()}
    assert set(got) == {"y", "w"}
    assert got["y"].lag_seconds == 540.0 and got["y"].watermark_before == T0 + dt.timedelta(minutes=9)
    assert got["w"].watermark_before == T0 + dt.timedelta(minutes=19)


def test_line_positions_across_blocks(spark):
    from streamtally.operators.files import line_positions

    # Made-up file with gaps in its line numbers, ranked in blocks of 3 line numbers.
    df = _rows(spark, [("f", n, 0, 0, str(n), None) for n in (1, 2, 5, 6, 7, 11, 12, 20)]
               + [("g", 4, 0, 0, "x", None)])
    got = {(r.file_name, r.line_no): r._pos for r in line_positions(df, bucket_lines=3).collect()}
    assert [got[("f", n)] for n in (1, 2, 5, 6, 7, 11, 12, 20)] == list(range(1, 9))
    assert got[("g", 4)] == 1


def test_rows_are_lost_only_once_their_window_has_closed(spark):
    # Three made-up files; the first sets the watermark to 10:01:30.
    rows = [("a", "2026-03-02 11:00:00", "2026-03-02 10:02:30"), ("b", "2026-03-02 11:00:10", "2026-03-02 10:01:10"),
            ("c", "2026-03-02 11:00:10", "2026-03-02 10:00:50")]
    records = spark.createDataFrame(rows, "file_name string, l string, f string").selectExpr(
        "file_name", "timestamp(l) AS listed_at", "timestamp(f) AS file_time")
    row = late_rows_by_hour(records).first()
    assert (row["files"], row.late_files) == (3, 1)
