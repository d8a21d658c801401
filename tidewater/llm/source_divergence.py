"""Compare the vocabularies of sources: how far the term frequencies of a language's sources lie apart, and by which terms.

1. Identical texts of a language become one row with the number of its copies in each source.
2. Each text is cut into terms once.  Its counts are added to every source that holds it, times its copies, and
   tasks add up what they have seen before they send it.
3. Languages keep the terms of enough documents.  A term's frequency in a source is smoothed, so a term that a source
   lacks has a frequency as well, the same for all terms that it lacks.
4. Pairs of sources are therefore compared on the terms that one of them has; the others add a constant each.  Sources
   and terms are dealt into tiles of bounded size, which return one sum a pair.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
#: Frequencies are whole numbers of one billionth; every count is raised by this much.
SCALE, RAISED = 1_000_000_000, 5
#: Distinct terms that a task adds up before it sends them, sources of a tile, and terms of a tile.
TERMS_TOGETHER, TILE_SOURCES, TILE_TERMS = 500_000, 64, 20_000
#: Terms are runs of letters: A-Z, which become a-z, and everything beyond ASCII.
_TERMS = bytes(c if c >= 0x80 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Every text of a language once, with the copies in each source: lang, text, sources (source, copies).

    Copies within a batch are counted where they are read, so that a common text does not travel as often as it occurs.
    """

    def collapse(batches):
        for batch in batches:
            yield from pa.Table.from_batches([batch]).group_by(["lang", "text", "source"]).aggregate([([], "count_all")]).rename_columns(["lang", "text", "source", "copies"]).to_batches()

    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "text", "source")])
    together = named.mapInArrow(collapse, "lang string, text string, source string, copies long").repartition("lang", "text")
    copies = together.groupBy("lang", "text", "source").agg(F.sum("copies").alias("copies"))
    return copies.groupBy("lang", "text").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))


def term_counts(texts: DataFrame, documents: int = 1) -> DataFrame:
    """Occurrences of the terms that at least so many documents of a language hold: lang, source, term, documents, occurrences.

    ``documents`` are those of the whole language.  Each source also has a row with the term ''.
    """

    def count(batches):
        seen: dict[tuple, tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            for lang, text, sources in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), batch["sources"].to_pylist()):
                found = Counter(text.as_py().translate(_TERMS).split())
                found[b""] = 0
                for place in sources:
                    documents, occurrences = seen.setdefault((lang, place["source"]), (Counter(), Counter()))
                    held -= len(documents)
                    copies = place["copies"]
                    for term, n in found.items():
                        documents[term] += copies
                        occurrences[term] += copies * n
                    held += len(documents)
                if held >= TERMS_TOGETHER:
                    yield from packed(seen)
                    seen, held = {}, 0
        yield from packed(seen)

    def packed(seen):
        for (lang, source), (documents, occurrences) in seen.items():
            n = len(documents)
            columns = [pa.array([lang] * n), pa.array([source] * n), pa.array(documents.keys(), pa.binary()).cast(pa.string()), pa.array(documents.values(), pa.int64()), pa.array(occurrences.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "documents", "occurrences"])

    parts = texts.mapInArrow(count, "lang string, source string, term string, documents long, occurrences long")
    # Most terms are rare: one exchange brings a term's sources together, and rare terms go before anything is written.
    counts = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    counts = counts.withColumn("documents", F.sum("documents").over(Window.partitionBy("lang", "term")))
    return counts.where((F.col("documents") >= documents) | (F.col("term") == ""))


def _frequency(occurrences: Column, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (occurrences + RAISED) / (total + RAISED * terms)), in exact arithmetic."""
    above = (occurrences + RAISED).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (F.col(total) + RAISED * F.col(terms)).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


@dataclass
class Divergence:
    """How far sources lie apart, in billionths.

    ``pairs`` has lang, source, other and distance, the summed difference over all kept terms, in both directions.
    ``terms`` has lang, source, term and excess, for the source's terms that are more frequent than in the whole language.
    """

    pairs: DataFrame
    terms: DataFrame


def source_divergence(docs: DataFrame, documents: int = LEAST_DOCUMENTS) -> Divergence:
    """Compare the sources of each language by the terms that at least ``documents`` of the language's documents hold.

    Takes lang, source and text and ignores other columns; nulls are empty.  Terms are runs of letters with A-Z as a-z.  Every
    row counts as a document, copies too.  A source without kept terms is compared as one that lacks them all; without
    kept terms in the language, all distances are 0.  An empty table gives no rows.
    """
    counts = term_counts(distinct_texts(docs), documents).drop("documents").checkpoint()
    kept = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("occurrences").alias("all"))
    rows = counts.join(kept, ["lang", "term"])

    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("total_all"))
    totals = rows.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    sources = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    sources = sources.fillna(0, ["total", "terms", "total_all"]).withColumn("lacking", F.when(F.col("terms") > 0, _frequency(F.lit(0), "total", "terms")).otherwise(0))
    per_language = sources.groupBy("lang").agg(F.ceil(F.count("*") / TILE_SOURCES).cast("int").alias("tiles"))
    sources = sources.join(per_language, "lang").checkpoint()

    rows = rows.join(sources, ["lang", "source"]).withColumn("level", _frequency(F.col("occurrences"), "total", "terms"))
    excess = F.col("level") - _frequency(F.col("all"), "total_all", "terms")
    terms = rows.where("occurrences > 0").select("lang", "source", "term", excess.alias("excess")).where("excess > 0")
    return Divergence(_distances(sources, rows), terms)


def _distances(sources: DataFrame, rows: DataFrame) -> DataFrame:
    """Summed differences between the sources of a language, from its terms' levels and each source's level of lacking terms."""
    parts = F.ceil(F.col("terms") / TILE_TERMS).cast("int")
    every_part = F.explode(F.sequence(F.lit(0), F.greatest(parts - 1, F.lit(0))))
    heads = sources.select("lang", "source", "tiles", "terms", every_part.alias("part"), F.lit(None).cast("string").alias("term"), F.col("lacking").alias("level"))
    both = heads.union(rows.select("lang", "source", "tiles", "terms", F.pmod(F.xxhash64("term"), parts).cast("int"), "term", "level"))
    both = both.withColumn("tile", F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    both = both.withColumns({"first": F.least("tile", "with"), "second": F.greatest("tile", "with")}).drop("with", "tiles")

    def compare(table: pd.DataFrame) -> pd.DataFrame:
        head, found = table[table["term"].isna()], table[table["term"].notna()]
        lacking, tile = head["level"].to_numpy(), head["tile"].to_numpy()
        term, names = pd.factorize(found["term"])
        level = np.repeat(lacking[:, None], len(names), axis=1)
        level[pd.Index(head["source"]).get_indexer(found["source"]), term] = found["level"]
        results = []
        for i, source in enumerate(head["source"]):
            others = np.flatnonzero((tile != tile[i]) | (table["first"].iloc[0] == table["second"].iloc[0]))
            others = others[others != i]
            results.append(pd.DataFrame({
                "lang": table["lang"].iloc[0], "source": source, "other": head["source"].to_numpy()[others],
                "distance": np.abs(level[others] - level[i]).sum(axis=1), "seen": len(names),
                "apart": np.abs(lacking[others] - lacking[i]), "terms": head["terms"].iloc[0],
            }))
        return pd.concat(results)

    schema = "lang string, source string, other string, distance long, seen long, apart long, terms long"
    tiles = both.groupBy("lang", "part", "first", "second").applyInPandas(compare, schema)
    unseen = (F.any_value("terms") - F.sum("seen")) * F.any_value("apart")
    return tiles.groupBy("lang", "source", "other").agg((F.sum("distance") + unseen).alias("distance"))


def divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """Each source's distances to the others of its language, and the terms that most set it apart from the language."""
    found = source_divergence(read_table(spark, root, "documents"))
    pairs = found.pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.col("distance").alias("value"))
    terms = found.terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.col("excess").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).where(F.col("rank") <= TOP_TERMS))
