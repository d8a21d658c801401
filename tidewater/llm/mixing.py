"""Mix sources to target weights by temperature.

A source's share of all tokens is raised to an exponent between 0 (all sources alike) and 1 (shares as
they are), and the results are normalised to weights.  The exponent is found by bisection, so that the
weights reach a target entropy, or no source is repeated more often than a limit.

The weights are realised in blocks: each source's documents are dealt to blocks by hash, and every pass
over a source takes its blocks in a new random order until the source's token budget is spent.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

REPEAT_LIMIT = 2.0
#: Blocks of a source at most; a budget is met to within one block.
BLOCKS = 1 << 14


def _bisect(rises: Callable[[float], float], target: float) -> float:
    """The exponent in [0, 1] where a monotone function crosses ``target``, or the nearer end."""
    up = rises(1.0) >= rises(0.0)
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (rises(middle) < target) == up else (low, middle)
    return (low + high) / 2


def source_weights(tokens: np.ndarray, repeat_limit: float = REPEAT_LIMIT, entropy: float | None = None) -> np.ndarray:
    """Weights of sources with so many tokens, for a target entropy (in nats) or else a limit on repeats.

    Repeats are counted for a mixture that uses every document at least once.
    """
    share = np.asarray(tokens, float) / np.sum(tokens)

    def weights(exponent: float) -> np.ndarray:
        w = share**exponent
        return w / w.sum()

    if entropy is not None:
        return weights(_bisect(lambda e: -(weights(e) * np.log(weights(e))).sum(), entropy))
    most = lambda e: (weights(e) / share).max() / (weights(e) / share).min()
    return weights(_bisect(most, repeat_limit))


def mix_sources(docs: DataFrame, repeat_limit: float = REPEAT_LIMIT, entropy: float | None = None, budget: float | None = None, seed: int = 0) -> DataFrame:
    """The mixture: rows of ``docs`` as often as their source's weight asks, with where they come.

    Adds mix_tokens (words and an end), mix_weight, mix_pass (from 0) and mix_position, by which the
    mixture is to be read; at any point of that order, sources have about their weights.  ``budget`` is
    the mixture's size in tokens; by default it is as large as it takes to use every document at least
    once, so nothing is lost.  A null source is a source of its own, a null text has one token, and
    repeated rows count as documents of their own.  Columns with the added names are replaced.
    """
    own = [c for c in docs.columns if not c.startswith("mix_")]
    sized = docs.select(
        *own,
        (F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1).cast("long").alias("mix_tokens"),
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(BLOCKS)).alias("_block"),
    )
    blocks = sized.groupBy("source", "_block").agg(F.sum("mix_tokens").alias("tokens")).checkpoint()
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").collect()  # one row per source
    tokens = np.array([r.tokens for r in totals], float)
    weights = source_weights(tokens, repeat_limit, entropy) if len(totals) else tokens
    wanted = budget if budget is not None else max(tokens / weights, default=0)
    passes = pa.table({"source": [r.source for r in totals], "mix_weight": weights, "_passes": weights * wanted / tokens, "_total": tokens.astype(np.int64)})
    plan = docs.sparkSession.createDataFrame(passes, docs.select("source").schema.add("mix_weight", "double").add("_passes", "double").add("_total", "long"))

    every = blocks.join(F.broadcast(plan.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    # A share that rounding leaves beside a whole number of passes is no further pass.
    every = every.withColumn("mix_pass", F.explode(F.expr("sequence(0, greatest(0, cast(ceil(_passes - 1e-9) as int) - 1))")))
    order = Window.partitionBy("source", "mix_pass").orderBy(F.xxhash64("_block", "mix_pass", F.lit(seed)), "_block")
    before = F.sum("tokens").over(order) - F.col("tokens")
    every = every.withColumn("_read", F.col("mix_pass") + before / F.col("_total")).where("_read < _passes - 1e-9")
    chosen = every.select(
        F.col("source").alias("_source"), F.col("_block").alias("_chosen"), "mix_weight", "mix_pass", (F.col("_read") / F.col("_passes")).alias("mix_position")
    )
    mixed = sized.join(chosen, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_chosen")))
    return mixed.select(*own, "mix_tokens", "mix_weight", "mix_pass", "mix_position")


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents' mixture without their texts: which document is read when, and how often."""
    docs = read_table(spark, root, "documents")
    return mix_sources(docs).select("doc_id", "source", "mix_tokens", "mix_weight", "mix_pass", "mix_position")
