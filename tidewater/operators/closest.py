"""The closest partner of a row within its group: by number, and by spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import forward_fill

#: Texts of a group that one tile compares with each other; larger groups are cut into more tiles.
WANTED_TILE, KNOWN_TILE = 1_000, 10_000


def closest_value(wanted: DataFrame, known: DataFrame, key: str, value: str, id_col: str, stretch: float) -> DataFrame:
    """For each distinct (key, value) of ``wanted``, the row of ``known`` with the same key and the closest value.

    Returns key, value and closest, a struct of the row's id and its other columns.  Differences count in whole hundredths,
    rounded half up, and ties go to the lower id.  Keys without a known row are left out.

    No pairs are formed: the nearest known values below and above are carried along the ordered values, which gives the
    smallest difference; rows at that difference are then looked up by their value in hundredths.  ``stretch`` is the width
    of the value ranges that are ordered on their own, so that a key with very many rows is spread over tasks.
    """
    others = [c for c in known.columns if c not in (key, value, id_col)]
    known = known.groupBy(key, value).agg(F.min(F.struct(id_col, *others)).alias("closest"))
    marked = known.select(key, value, F.col(value).alias("_known")).union(wanted.select(key, value, F.lit(None).cast("double")))
    line = marked.groupBy(key, value).agg(F.max("_known").alias("_known")).withColumn("_up", F.floor(F.col(value) / stretch))
    line = forward_fill(line, "_known", value, keys=[key], out="_below", block_col="_up")
    line = line.withColumn("_down", -F.col("_up")).withColumn("_falling", -F.col(value))
    line = forward_fill(line, "_known", "_falling", keys=[key], out="_above", block_col="_down")

    away = lambda other: F.round(F.abs(F.col(value) - F.col(other)), 2)
    gaps = wanted.select(key, value).distinct().join(line.select(key, value, "_below", "_above"), [key, value])
    gaps = gaps.withColumn("_gap", F.least(away("_below"), away("_above"))).where("_gap is not null")
    cent = lambda x: F.floor(x * 100)
    near = [cent(F.col(value) + sign * F.col("_gap")) + i for sign in (-1, 1) for i in (-1, 0, 1)]
    gaps = gaps.withColumn("_cent", F.explode(F.array_distinct(F.array(*near))))
    at = known.select(F.col(key).alias("_key"), F.col(value).alias("_value"), cent(F.col(value)).alias("_at"), "closest")
    met = gaps.join(at, (gaps[key] == at["_key"]) & (gaps["_cent"] == at["_at"])).where(away("_value") == F.col("_gap"))
    return met.groupBy(key, value).agg(F.min("closest").alias("closest"))


def closest_text(wanted: DataFrame, known: DataFrame, key: str, text: str) -> DataFrame:
    """For each distinct (key, text) of ``wanted``, the text of ``known`` with the same key that takes the fewest edits.

    Returns key, text, closest and edits.  An edit inserts, deletes or replaces one character; ties go to the first text in
    code-point order.  Keys without a known text are left out.

    Texts that are known need no search.  The others are compared with all texts of their key, in tiles of a bounded size,
    and every task keeps only the best of each text.
    """
    wanted, known = wanted.select(key, text).distinct(), known.select(key, text).distinct()
    equal = wanted.join(known, [key, text]).select(key, text, F.col(text).alias("closest"), F.lit(0).alias("edits"))
    rest = wanted.join(known, [key, text], "left_anti")

    tiles = lambda df, size, name: df.groupBy(key).agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    grid = tiles(rest, WANTED_TILE, "_rows").join(tiles(known, KNOWN_TILE, "_columns"), key)
    place = lambda count: F.pmod(F.xxhash64(text), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rest = rest.join(grid, key).select(key, text, place("_rows").alias("_row"), every("_columns").alias("_column"))
    known = known.join(grid, key).select(key, text, every("_rows").alias("_row"), place("_columns").alias("_column"))
    known = known.groupBy(key, "_row", "_column").agg(F.collect_list(text).alias("_texts"))
    # A text meets the list of its tile, so pairs are never rows that would have to be sorted.
    nearest = F.array_min(F.transform("_texts", lambda other: F.struct(F.levenshtein(text, other).alias("edits"), other.alias("closest"))))
    pairs = rest.join(known, [key, "_row", "_column"]).select(key, text, nearest.alias("_best"))
    best = pairs.groupBy(key, text).agg(F.min("_best").alias("_best"))
    return equal.union(best.select(key, text, "_best.closest", "_best.edits"))
