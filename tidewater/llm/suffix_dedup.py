"""Remove byte strings that a corpus repeats, by sorting sampled suffixes.

A full suffix array of a large corpus is many times its size.  Two equal strings of ``length`` bytes
have the same anchor, a short gram inside them, at the same offset, so it is enough to sort the
suffixes that start at anchors.  Those are range-partitioned by the fingerprint of their leading gram,
with splitters that Spark samples; equal grams have equal fingerprints, so no group crosses a boundary.
Each partition is sorted by that first key, and suffixes that share it by the fingerprints of the
``length``-byte strings around their anchor, so equal strings end up as neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.repeats import Windows, repeated_spans, with_spans
from tidewater.llm.text import blocks, byte_values, prefix_hash, range_hash
from tidewater.sources.tables import read_table

LENGTH_BYTES = 400
ANCHOR_BYTES = 64
#: Texts that are cut and handed on together have about so many bytes.
CUT_BYTES = 4_000_000


def _with_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with a last column of the byte spans that ``length``-byte strings with a copy elsewhere cover; they may overlap."""

    def unpack(bodies):
        sizes = np.array([len(x.as_buffer()) for x in bodies])
        data = np.frombuffer(b"".join(x.as_buffer() for x in bodies), np.uint8)
        starts = np.ones(len(data), bool)
        ends = np.cumsum(sizes)
        tail = np.zeros(len(data) + 1, np.int64)
        np.add.at(tail, ends - length + 1, 1)
        np.add.at(tail, ends, -1)
        starts &= np.cumsum(tail[:-1]) == 0
        at = np.flatnonzero(starts)
        return range_hash(prefix_hash(byte_values(data)), at, at + length)

    spans = repeated_spans(
        docs,
        Windows(length, min(ANCHOR_BYTES, length), lambda block: (byte_values(block.data), block.offsets)),
        pack=lambda block, hashes, a, b: block.data[a : b - 1 + length].tobytes(),
        unpack=unpack,
        exchange=lambda runs: runs.repartitionByRange("anchor").sortWithinPartitions("anchor"),
    )
    longer = max(map(len, docs.columns)) + 1  # than any name of docs, so that none clashes
    return with_spans(docs, spans, "repeats".ljust(longer, "_"))


def _cut(texts: pa.Array, spans: pa.Array) -> Iterator[tuple[int, list, list]]:
    """For runs of texts: the first row, each text's merged spans, and its remaining bytes."""
    for block in blocks(texts, limit=CUT_BYTES):
        removed, kept = [], []
        for i in range(block.rows):
            text = block.data[block.offsets[i] : block.offsets[i + 1]]
            merged = []
            for span in sorted((x["start"], x["stop"]) for x in spans[block.first + i].as_py() or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "stop": b} for a, b in merged] or None)
        yield block.first, removed, kept


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH_BYTES) -> DataFrame:
    """Each document without the bytes covered by a ``length``-byte string that also starts elsewhere.

    Needs ``doc_id`` and ``text`` (judged as UTF-8; null is empty).  Returns every input row with
    ``removed`` (sorted, separate byte ranges; null if none) and ``kept``, the remaining bytes.  Cuts can
    fall inside a multi-byte character, so ``kept`` is binary.  Copies of a row count as separate places.
    Columns that are already called removed or kept are replaced.
    """
    docs = docs.drop("removed", "kept")
    columns, ranges = docs.columns, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def cut(batches):
        for batch in batches:
            for first, removed, kept in _cut(batch["text"], batch.column(len(columns))):
                rows = batch.slice(first, len(kept))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(removed, ranges), pa.array(kept, pa.binary())], [*columns, "removed", "kept"])

    schema = docs.select("*", F.lit(None).cast("array<struct<start:int,stop:int>>").alias("removed"), F.lit(None).cast("binary").alias("kept")).schema
    return _with_repeats(docs, length).mapInArrow(cut, schema)


def cut_repeated_strings(docs: DataFrame, length: int = LENGTH_BYTES) -> DataFrame:
    """``docs`` with repeated strings cut from their texts; characters that a cut splits go as a whole.

    Null texts stay null, and all other columns stay as they are, whatever their names.
    """
    columns, text = docs.columns, docs.columns.index("text")

    def cut(batches):
        for batch in batches:
            for first, _, kept in _cut(batch["text"], batch.column(len(columns))):
                rows = batch.slice(first, len(kept)).select(columns)
                texts = [new.decode("utf-8", "ignore") if there else None for new, there in zip(kept, rows["text"].is_valid().to_pylist())]
                yield rows.set_column(text, "text", pa.array(texts, pa.string()))

    return _with_repeats(docs, length).mapInArrow(cut, docs.schema)


def repeated_string_report(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated byte strings does to every document, with the SHA-256 of what is left."""
    cut = remove_repeated_strings(read_table(spark, root, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    return cut.select(
        "doc_id",
        size.cast("long").alias("n_bytes"),
        (size - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
