"""Find benchmark items inside training documents.

A window is a run of consecutive item words; a shorter item is one window as a whole.  Looking for each
window at each place would compare everything with everything, so the search is a prefix-filtered join:
each window is represented by its rarest word, counted over all documents.  Only where a document has that
word can the window occur; the word's place in the window then says where it must start, the text's length
whether it fits, and the fingerprint of the words there whether it is the same sequence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import NON_ALPHANUMERIC, Block, blocks, find_words, prefix_hash, range_hash, window_starts, word_hashes
from tidewater.sources.tables import read_table

WINDOW_WORDS = 10
#: Item words that are searched for in one pass over the documents: their windows take some 100 MB in a task.
WORDS_PER_PASS = 2_000_000


def _tokens(block: Block):
    words = find_words(block, NON_ALPHANUMERIC)
    return words, word_hashes(block, words, lower=True)


def _item_passes(items: DataFrame, words_per_pass: int) -> list[list]:
    """The items in passes of bounded size, so that no task or broadcast holds more than one pass."""
    sized = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    words = sized.agg(F.sum(F.length("text") / 2)).first()[0] or 0  # a word and its separator take two characters at least
    passes = int(words // words_per_pass) + 1
    sized = sized.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    return [[(r.item_id, r.text) for r in sized.where(F.col("part") == i).toLocalIterator()] for i in range(passes)]


def _windows(items: list, window: int) -> dict[str, np.ndarray]:
    """All windows of some items: fingerprint, length, item, and the hashes of their words."""
    found = {"key": [], "length": [], "item": [], "at": []}
    words_so_far, hashes = 0, []
    for block in blocks(pa.array([t for _, t in items], pa.large_string())):
        words, values = _tokens(block)
        sums = prefix_hash(values)
        sizes = np.diff(words.first)
        whole = np.flatnonzero((sizes > 0) & (sizes < window))
        at = np.concatenate([window_starts(words.first, window), words.first[:-1][whole]])
        length = np.concatenate([np.full(len(at) - len(whole), window), sizes[whole]])
        found["key"].append(range_hash(sums, at, at + length))
        found["length"].append(length)
        found["item"].append(block.first + np.searchsorted(words.first, at, "right") - 1)
        found["at"].append(at + words_so_far)
        words_so_far += len(values)
        hashes.append(values)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return {k: join(v, np.uint64 if k == "key" else np.int64) for k, v in found.items()} | {"words": join(hashes, np.uint64)}


def _corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often all documents use each of the (sorted) words."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        total = np.zeros(len(known.value), np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                _, values = _tokens(block)
                at = np.minimum(np.searchsorted(known.value, values), len(known.value) - 1)
                total += np.bincount(at[known.value[at] == values], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "uses"])

    out = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        counts = docs.select("text").mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
        for row in counts.toLocalIterator():
            out[row.word] = row.uses
    return out


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, words_per_pass: int = WORDS_PER_PASS, column: str = "leak"
) -> DataFrame:
    """``docs`` with a struct ``column``: n_words, hit (the places of words inside an item's window) and items.

    ``docs`` needs ``text`` and ``benchmark`` item_id and text.  Words are runs of digits, letters and
    non-ASCII characters, with A-Z as a-z.  A null text has no words, on either side.  Items with equal
    texts are all reported.  ``items`` holds the sorted distinct item ids, as strings.  A column of ``docs``
    that is already called ``column`` is replaced.
    """
    leak = "struct<n_words:long, hit:array<int>, items:array<string>>"
    found = docs.withColumn(column, F.lit(None).cast(leak))
    schema = found.schema
    for items in _item_passes(benchmark, words_per_pass):
        w = _windows(items, window)
        vocabulary, word = np.unique(w.pop("words"), return_inverse=True)
        uses = _corpus_counts(docs, vocabulary)[word] if len(vocabulary) else np.zeros(0, np.int64)
        rarest = w["at"].copy()
        for step in range(1, window):
            place = np.minimum(w["at"] + step, len(uses) - 1)
            rarer = (step < w["length"]) & (uses[place] < uses[rarest])
            rarest[rarer] = place[rarer]
        w["offset"] = rarest - w.pop("at")
        w["rarest"] = vocabulary[word[rarest]] if len(vocabulary) else np.zeros(0, np.uint64)
        # Windows of several items with the same words are looked up once.
        order = np.lexsort((w["key"], w["rarest"]))
        w = {k: v[order] for k, v in w.items()}
        new = np.append(True, (w["key"][1:] != w["key"][:-1]) | (w["length"][1:] != w["length"][:-1]))[: len(order)]
        at = np.flatnonzero(new)
        table = {k: w[k][at] for k in ("key", "length", "offset", "rarest")} | {"items": w["item"], "bounds": np.append(at, len(order))}
        shared = docs.sparkSession.sparkContext.broadcast((table, np.array([i for i, _ in items], object)))
        found = found.mapInArrow(lambda batches, shared=shared: _search(batches, *shared.value, column), schema)
    return found


def _search(batches, table: dict[str, np.ndarray], item_ids: np.ndarray, name: str):
    prefix, first_of = np.unique(table["rarest"], return_index=True)
    last_of = np.append(first_of[1:], len(table["rarest"]))
    for batch in batches:
        leaks = []
        earlier = batch[name]
        for block in blocks(batch["text"]):
            words, values = _tokens(block)
            place, which = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if len(prefix) and len(values):
                at = np.minimum(np.searchsorted(prefix, values), len(prefix) - 1)
                place = np.flatnonzero(prefix[at] == values)
                fan = (last_of - first_of)[at[place]]
                which = np.repeat(first_of[at[place]] - np.append(0, np.cumsum(fan)[:-1])[: len(fan)], fan) + np.arange(fan.sum())
                place = np.repeat(place, fan)
                start = place - table["offset"][which]
                doc = np.searchsorted(words.first, place, "right") - 1
                fits = (start >= words.first[doc]) & (start + table["length"][which] <= words.first[doc + 1])
                start, which = start[fits], which[fits]
                same = range_hash(prefix_hash(values), start, start + table["length"][which]) == table["key"][which]
                place, which = start[same], which[same]
            doc = np.searchsorted(words.first, place, "right") - 1
            order = np.argsort(doc, kind="stable")
            place, which = place[order], which[order]
            cuts = np.searchsorted(doc[order], np.arange(block.rows + 1))
            for i in range(block.rows):
                n = int(words.first[i + 1] - words.first[i])
                before = earlier[block.first + i].as_py() or {"hit": [], "items": []}
                hit, items = before["hit"], before["items"]
                if cuts[i] < cuts[i + 1]:
                    begin, windows = place[cuts[i] : cuts[i + 1]] - words.first[i], which[cuts[i] : cuts[i + 1]]
                    inside = np.zeros(n, bool)
                    inside[hit] = True
                    for a, b in set(zip(begin.tolist(), (begin + table["length"][windows]).tolist())):
                        inside[a:b] = True
                    hit = np.flatnonzero(inside).tolist()
                    rows = np.unique(np.concatenate([table["items"][table["bounds"][x] : table["bounds"][x + 1]] for x in np.unique(windows)]))
                    items = sorted({*items, *item_ids[rows]} - {None})
                leaks.append({"n_words": n, "hit": hit, "items": items})
        column = batch.schema.get_field_index(name)
        yield batch.set_column(column, name, pa.array(leaks, pa.struct([("n_words", pa.int64()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie inside benchmark items, and a digest of which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    leak = find_benchmark_text(docs, read_table(spark, root, "benchmark")).select("doc_id", "leak.*")
    return leak.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
    )
