"""Document quality from its lines: a linear-chain conditional random field over good and bad lines.

Every line is described by its characters and words and by the same features of the lines around it.
The field adds weights for staying good, staying bad and switching, so a line is judged in its context.
A document's quality is the mean of its lines' marginal probabilities of being good, weighted by their
length, and calibrated on the labelled documents.

Only labels of whole documents exist, so each line takes its document's label while fitting.  The model
is small and is fitted on the driver, on whole labelled documents of bounded number and size (``SAMPLE_DOCUMENTS``, ``SAMPLE_BYTES``).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import Block, blocks, byte_values, find_words, mix, prefix_hash, range_hash, word_hashes
from tidewater.sources.tables import read_table

#: Labelled documents that the model is fitted on at most, picked by a hash of their id.
SAMPLE_DOCUMENTS = 4_000
#: Bytes of whole documents that the model is fitted on at most.  A document of more than a sixteenth of it is not picked.
SAMPLE_BYTES = 16_000_000
GOOD_FROM = 0.3
STEPS = 300

_KINDS = [
    [c for c in range(256) if chr(c) in chars]
    for chars in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-?()", "!", "|<>{}[]=\\/", "#$%&*+@^_`~")
] + [list(range(0x80, 0x100))]


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the lines' lengths in bytes, and the first line of each text (which has one at least)."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.sort(np.concatenate([block.offsets[:-1], breaks + 1]), kind="stable")
    # A line that a break opens at the very end of a text sorts before the next text's first line.
    first = np.searchsorted(breaks, block.offsets) + np.arange(len(block.offsets))
    ends = np.append(starts[1:], block.offsets[-1])
    size = np.maximum(ends - starts, 0)
    length = np.maximum(size, 1)
    columns = []
    for kind in _KINDS:
        seen = np.zeros(len(block.data) + 1, np.int64)
        np.cumsum(np.isin(np.arange(256), kind)[block.data], out=seen[1:])
        columns.append((seen[ends] - seen[starts]) / length)
    words = find_words(block)
    hashes = word_hashes(block, words, lower=True)
    line = np.searchsorted(starts, words.starts, "right") - 1
    n = np.bincount(line, minlength=len(starts))
    some = np.maximum(n, 1)
    again = np.zeros(len(line), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    keys = mix(hashes + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    copy = np.zeros(len(line), bool)
    copy[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    columns += [np.bincount(line[again], minlength=len(starts)) / some, np.bincount(line[copy], minlength=len(starts)) / some]
    columns += [np.log1p(n), np.minimum(size / some, 40) / 10, n == 0]
    text = np.repeat(np.arange(block.rows), np.diff(first)).astype(np.uint64)
    keys = mix(range_hash(prefix_hash(byte_values(block.data)), starts, np.maximum(ends, starts)) + text)
    _, index, times = np.unique(keys, return_inverse=True, return_counts=True)
    columns.append(times[index] > 1)
    return np.column_stack(columns).astype(np.float32), size + 1, first


def with_neighbours(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after (zeros outside the text), and a constant."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([x, before, after, np.ones((len(x), 1), x.dtype)], axis=1)


def marginals(odds: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward for all texts at once.

    ``odds`` are the lines' scores for good against bad, ``moves[a, b]`` the score of state b after a
    (0 bad, 1 good).  Returns each line's probability of being good, and the expected number of moves.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")  # texts with more than t lines
    emit = np.stack([1 / (1 + np.exp(np.clip(odds, -50, 50))), 1 / (1 + np.exp(-np.clip(odds, -50, 50)))], axis=1) + 1e-30
    step = np.exp(moves - moves.max())
    forward, backward = np.empty((len(odds), 2)), np.ones((len(odds), 2))
    for t, n in enumerate(active):
        at = begin[:n] + t
        now = emit[at] * (forward[at - 1] @ step if t else 1.0)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = begin[: active[t]] + t
        ahead = emit[at] * backward[at]
        back = ahead @ step.T
        joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


@dataclass
class LineField:
    """A fitted field with the scaling of its features and the calibration of its document scores."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    calibration: np.ndarray

    def quality(self, features: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Length-weighted mean probability of a text's lines to be good, as log odds."""
        x = with_neighbours((features - self.mean) / self.spread, first)
        good, _ = marginals(x @ self.weights, first, self.moves)
        share = np.add.reduceat(good * lengths, first[:-1]) / np.add.reduceat(lengths, first[:-1])
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def score(self, block: Block) -> np.ndarray:
        """The calibrated probability of every text to be good."""
        return 1 / (1 + np.exp(-(self.calibration[0] * self.quality(*line_features(block)) + self.calibration[1])))


def _climb(gradient, start: np.ndarray, rate: float, steps: int) -> np.ndarray:
    """Gradient ascent with per-weight step sizes (Adam)."""
    x, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x += rate * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    return x


def fit_field(texts: list[str], good: np.ndarray, steps: int = STEPS) -> LineField:
    """Fit on labelled texts.  Without both labels, every document gets the share of good ones as its score."""
    parts = [line_features(b) for b in blocks(pa.array(texts, pa.large_string()))]
    if len(np.unique(good)) < 2:
        width = len(line_features(next(blocks(pa.array([""]))))[0][0])
        share = float(np.clip(np.mean(good) if len(good) else 0.5, 0.01, 0.99))
        return LineField(np.zeros(width), np.ones(width), np.zeros(3 * width + 1), np.zeros((2, 2)), np.array([0.0, np.log(share / (1 - share))]))
    features = np.concatenate([p[0] for p in parts])
    lengths = np.concatenate([p[1] for p in parts])
    first = np.append(0, np.cumsum(np.concatenate([np.diff(p[2]) for p in parts])))
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = with_neighbours((features - mean) / spread, first)
    sizes = np.diff(first)
    label = np.repeat(good, sizes)
    stays = np.diag([(sizes - 1)[good == 0].sum(), (sizes - 1)[good == 1].sum()])

    def gradient(w):
        p, expected = marginals(x @ w[:-4], first, w[-4:].reshape(2, 2))
        return np.append(x.T @ (label - p), stays - expected) / len(good) - 1e-3 * w

    w = _climb(gradient, np.zeros(x.shape[1] + 4), 0.05, steps)
    field = LineField(mean, spread, w[:-4], w[-4:].reshape(2, 2), np.array([1.0, 0.0]))
    odds = field.quality(features, lengths, first)

    def calibrate(c):
        miss = good - 1 / (1 + np.exp(-(c[0] * odds + c[1])))
        return np.array([miss @ odds, miss.sum()]) / len(good) - 1e-3 * c

    field.calibration = _climb(calibrate, field.calibration, 0.05, steps)
    return field


def score_quality(docs: DataFrame, labels: DataFrame, holdout: int = 5, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a document is of good quality.

    ``labels`` has doc_id and quality (1 good, 0 bad).  Documents whose CRC-32 of the id is a multiple of
    ``holdout`` never take part in fitting, nor do rows with a null id, label or text; of rows with one id, one does.  A null text is
    scored as an empty one.  Repeated rows are scored alike.  A column ``quality_score`` is replaced.
    """
    known = labels.select("doc_id", "quality").where(f"quality in (0, 1) and crc32(cast(doc_id as string)) % {holdout} != 0").dropDuplicates(["doc_id"])
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))  # at most ``sample`` rows
    size, order = F.octet_length("text"), Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = docs.select("doc_id", "text").where(size <= SAMPLE_BYTES // 16).join(chosen, "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    rows = rows.withColumn("so_far", F.sum(size).over(order)).where(F.col("so_far") <= SAMPLE_BYTES).drop("so_far").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    field = docs.sparkSession.sparkContext.broadcast(fit_field([r.text for r in rows], np.array([r.quality for r in rows])))
    scored = docs.withColumn("quality_score", F.lit(None).cast("double"))

    def score(batches):
        for batch in batches:
            scores = [field.value.score(b) for b in blocks(batch["text"])]
            column = batch.schema.get_field_index("quality_score")
            yield batch.set_column(column, "quality_score", pa.array(np.concatenate(scores) if scores else [], pa.float64()))

    return scored.mapInArrow(score, scored.schema)


def keep_good(docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """The documents whose quality score is ``good_from`` or more, with their own columns."""
    return score_quality(docs, labels).where(F.col("quality_score") >= good_from).select(*docs.columns)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, the class it falls in, and whether its label was held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return score_quality(docs, read_table(spark, root, "labels")).select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
