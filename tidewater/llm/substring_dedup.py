"""Remove passages that a corpus repeats word for word.

A window is a number of consecutive words.  Every word covered by a window whose word sequence also
starts anywhere else, in the same document or another, is removed.  Windows are judged on the input,
so the result does not depend on any order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.repeats import Windows, repeated_spans, with_spans
from tidewater.llm.text import blocks, find_words, word_hashes
from tidewater.sources.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 12


def _word_items(block):
    words = find_words(block)
    return word_hashes(block, words), words.first


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words of repeated windows.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input row: doc_id,
    n_words, n_removed and ``kept_text``, the kept words joined by one space.  A null or empty text has
    no words.  Copies of a row count as separate places, so each loses all windows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(
        texts,
        Windows(window, min(ANCHOR_WORDS, window), _word_items),
        pack=lambda block, hashes, a, b: hashes.tobytes(),
        unpack=lambda bodies: np.frombuffer(b"".join(x.as_buffer() for x in bodies), np.uint64),
        exchange=lambda runs: runs.repartition("anchor").sortWithinPartitions("anchor"),
    )

    def cut(batches):
        for batch in batches:
            spans = batch["spans"]
            for block in blocks(batch["text"]):
                words = find_words(block)
                text, starts, ends = block.data.tobytes(), words.starts.tolist(), words.ends.tolist()
                kept_texts, removed = [], []
                for i in range(block.rows):
                    a, b = int(words.first[i]), int(words.first[i + 1])
                    if (found := spans[block.first + i].as_py()) is None:
                        kept, n = range(a, b), 0
                    else:
                        gone = np.zeros(b - a, bool)
                        for span in found:
                            gone[span["start"] : span["stop"]] = True
                        kept, n = (np.flatnonzero(~gone) + a).tolist(), int(gone.sum())
                    kept_texts.append(b" ".join([text[starts[j] : ends[j]] for j in kept]))
                    removed.append(n)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, block.rows), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return with_spans(texts, spans).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages does to every document, with the SHA-256 of the text that is left."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
