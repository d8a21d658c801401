"""Drop lines that many documents share, such as menus, footers and notices, from all documents but one.

The lines seen so far are kept as sorted runs of line hashes on levels.  Documents arrive in batches.  The lines
of a batch are merge-joined with the runs: those that the runs already count in enough documents need no more
counting, the others become a run of their own.  A level that is full is merged into one run of the next level,
so a line is rewritten only as often as there are levels.  Runs are bucketed alike, so neither the join nor later
batches shuffle what is already there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.repeats import text_key, with_spans
from tidewater.session import fresh_path
from tidewater.sources.tables import read_table

LEAST_CHARACTERS = 40
LEAST_DOCUMENTS = 5
#: Batches that a whole table is cut into, and runs of a level that are merged into one.
BATCHES, FULL_LEVEL = 4, 2
_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _compared(text: Column) -> Column:
    """Each line as it is compared: without blanks at its ends and with A-Z as a-z."""

    def compared(line: Column) -> Column:
        line = F.btrim(line, F.lit(_BLANKS))
        return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))

    return F.transform(text_lines(text), compared)


def _hashes(line: str) -> list[Column]:
    return [F.xxhash64(line).alias("key"), F.xxhash64(F.lit(1), line).alias("check")]


class LineRuns:
    """How many documents hold each line, and the largest doc_id among them, as levels of sorted runs."""

    def __init__(self, spark: SparkSession, characters: int = LEAST_CHARACTERS, documents: int = LEAST_DOCUMENTS, full: int = FULL_LEVEL):
        self.spark, self.characters, self.documents, self.full = spark, characters, documents, full
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch of documents (doc_id, text) that the runs do not hold yet.  Batches come in any order."""
        lines = docs.select(F.col("doc_id").cast("long"), F.explode(F.array_distinct(_compared(docs["text"]))).alias("line"))
        lines = lines.where(F.length("line") >= self.characters).select("doc_id", *_hashes("line"))
        new = lines.groupBy("key", "check").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        for run in self.runs():
            known = run.where(F.col("n_docs") >= self.documents).select("key", "check", F.col("keeper").alias("_keeper"))
            same = (new["key"] == known["key"]) & (new["check"] == known["check"]) & (new["keeper"] <= known["_keeper"])
            new = new.join(known.hint("merge"), same, "left_anti")
        self._put(new, 0)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _put(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        path = fresh_path(self.spark, "line-run")
        name = path.rsplit("/", 1)[1].replace("-", "_")
        rows.write.bucketBy(self.buckets, "key", "check").sortBy("key", "check").option("path", path).saveAsTable(name)
        self.levels[level].append(self.spark.table(name))
        self.spark.sql(f"DROP TABLE {name}")  # only the name: the frame knows the files and their buckets
        if len(self.levels[level]) == self.full:
            merged, self.levels[level] = _merge(self.levels[level]), []
            self._put(merged, level + 1)

    def frequent(self) -> DataFrame:
        """The hashes of lines that enough documents hold (key, check), and the document that keeps them (keeper)."""
        return _merge(self.runs()).where(F.col("n_docs") >= self.documents).select("key", "check", "keeper")


def _merge(runs: list[DataFrame]) -> DataFrame:
    """One run of several by merge joins, bucket by bucket."""

    def both(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select("key", "check", F.col("n_docs").alias("_n_docs"), F.col("keeper").alias("_keeper"))
        n_docs = F.coalesce("n_docs", F.lit(0)) + F.coalesce("_n_docs", F.lit(0))
        return left.join(right.hint("merge"), ["key", "check"], "full").select("key", "check", n_docs.alias("n_docs"), F.greatest("keeper", "_keeper").alias("keeper"))

    return reduce(both, runs)


def drop_frequent_lines(docs: DataFrame, characters: int = LEAST_CHARACTERS, documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Each document without its lines that at least ``documents`` documents hold, except in the largest doc_id of them.

    Lines are compared without blanks at their ends and with A-Z as a-z; those of fewer than ``characters`` characters
    always stay.  Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input row: doc_id,
    n_lines (before), n_dropped and ``kept_text``, the other lines joined by line feeds.  A null or empty text is one
    empty line.  Every row counts as a document; rows that share the largest doc_id all keep the line, and rows
    without a doc_id keep it only if no row has one.  ``docs`` is read once for each batch and twice at the end.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    runs = LineRuns(docs.sparkSession, characters, documents)
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(docs.approxQuantile("doc_id", shares, 0.01)), reverse=True) if shares else []
    above = None
    for cut in [*cuts, None]:  # the largest ids first: they keep the lines that later batches then need not count
        part = F.lit(True) if cut is None else F.col("doc_id") > int(cut)
        if above is not None:
            part = part & (F.col("doc_id").isNull() | (F.col("doc_id") <= int(above)))
        runs.add(docs.where(part))
        above = cut

    lines = docs.select("doc_id", text_key(docs["text"]).alias("text_key"), F.posexplode(_compared(docs["text"])).alias("at", "line"))
    lines = lines.where(F.length("line") >= characters).select("doc_id", "text_key", "at", *_hashes("line"))
    dropped = lines.join(runs.frequent(), ["key", "check"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    dropped = dropped.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("spans"))

    found = with_spans(docs, dropped).withColumn("lines", text_lines(F.col("text")))
    n = F.size("lines")
    stay = F.array_except(F.sequence(F.lit(0), n - 1), F.col("spans"))
    kept = F.when(F.col("spans").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    dropped_lines = F.coalesce(F.size("spans"), F.lit(0))
    return found.select("doc_id", n.cast("long").alias("n_lines"), dropped_lines.cast("long").alias("n_dropped"), kept.alias("kept_text"))


def frequent_line_report(spark: SparkSession, root: str) -> DataFrame:
    """What dropping frequent lines does to every document, with the SHA-256 of the text that is left."""
    kept = drop_frequent_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
