"""Delimited and plain text files read in file order.

``read_lines`` gives each non-blank line of each file its 1-based position: lines are numbered
within each split of a file (ordered by the split's offset and the scan order inside it) and
shifted by the line counts of the earlier splits, so a single huge file is numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ordering import blocked_row_number


def read_lines(spark: SparkSession, path: str, keep_blank: bool = False) -> DataFrame:
    """(file, line_no, line) for every line of the text files at ``path``, in file order."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_scan"),
        F.col("value").alias("line"),
    )
    numbered = blocked_row_number(raw, ["file"], "_scan", "_split", out="line_no")
    out = numbered.select("file", F.col("line_no").cast("int").alias("line_no"), "line")
    return out if keep_blank else out.where(F.trim(F.col("line")) != "")


def read_delimited(spark: SparkSession, path: str, sep: str = ",", schema: str | None = None, null_value: str | None = None) -> DataFrame:
    """A delimited file with a header line.  Without a schema every cell is read as text (no
    inference pass over the data); ``null_value`` marks missing cells (e.g. ``.``)."""
    reader = spark.read.option("header", True).option("sep", sep)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
