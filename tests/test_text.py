import os
import tempfile

from tidewater.operators.reshape import transpose_table
from tidewater.sources.text import read_delimited, read_lines


def test_read_lines_keeps_file_order_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-test-")
    lines = [f"line {i}" if i % 7 else "" for i in range(1, 3001)]
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("first\nsecond\n")
    # Small splits so that one file is read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r.line_no, r.line) for r in df if r.file.endswith("a.txt"))
    assert a == [(i, f"line {i}") for i in range(1, 3001) if i % 7]
    b = sorted((r.line_no, r.line) for r in df if r.file.endswith("b.txt"))
    assert b == [(1, "first"), (2, "second")]


def test_read_delimited_and_transpose(spark):
    folder = tempfile.mkdtemp(prefix="delim-test-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write("measure;2010;2011\nBoats;10;.\nIdle;1.5;1.6\n")
    df = read_delimited(spark, path, sep=";", null_value=".")
    assert df.columns == ["measure", "2010", "2011"]
    wide = transpose_table(df, "measure", ["Boats", "Idle"], ["2010", "2011"])
    got = sorted(tuple(r) for r in wide.collect())
    assert got == [("2010", "10", "1.5"), ("2011", None, "1.6")]
