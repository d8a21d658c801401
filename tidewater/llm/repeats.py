"""Find every window of a fixed length that occurs at more than one place of a corpus.

Comparing all windows would shuffle many times the corpus.  Instead each window is represented by its
anchor: the smallest hash among the short grams inside it.  Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so there are far fewer anchors than windows.

1. A count-min sketch over anchors: each task marks the cells of its anchors, and the merged sketch
   says for any anchor whether it may occur twice.  It can overestimate, never underestimate.
2. A second scan keeps only runs of windows whose anchor may be repeated.  Repeats within a block of
   texts are settled there, and one of the copies travels on, so a group of copies that holds a large
   share of all rows reaches a later task as one row per block.
3. Runs with the same anchor meet in one task, which compares their windows exactly by 64-bit
   fingerprints within the anchor's group.  The sketch also counts the places of very common anchors, such
   as those in a footer of many texts.  Their windows are dealt to the more groups by fingerprint the more
   places there are, so equal windows still meet and no group grows with the corpus.

The result are spans of repeated items per text.  Texts are known by their id and fingerprint, so
repeated or null ids cannot mix up two texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import Block, blocks, mix, prefix_hash, range_hash, window_starts

#: Cells of the sketch, in two halves with a hash function each.  One bit a cell, so 16 MB, at any corpus size.
SKETCH_CELLS = 1 << 27
SHARD_CELLS = 1 << 16
#: Keys that a task marks at a time; the more, the fewer and longer the rows it sends.
KEYS_TOGETHER = 500_000
#: Places from which on an anchor's windows are dealt to several tasks by their fingerprints.
MANY_PLACES = 10_000
#: Bytes of text within which copies are settled at once; the more, the fewer of them travel.
COPIES_TOGETHER = 1_000_000


def _cells(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    half = np.uint64(SKETCH_CELLS // 2 - 1)
    return keys & half, ((keys >> np.uint64(34)) & half) + half + np.uint64(1)


class Sketch:
    """The merged bits, and the counts of the fullest cells; the bits travel compressed, since few are set in a small corpus."""

    def __init__(self, bits: np.ndarray, full: np.ndarray, counts: np.ndarray):
        self.bits, self.full, self.counts = bits, full, counts

    def __getstate__(self) -> tuple:
        return zlib.compress(self.bits.tobytes(), 1), self.full, self.counts

    def __setstate__(self, packed: tuple) -> None:
        bits, self.full, self.counts = packed
        self.bits = np.frombuffer(zlib.decompress(bits), np.uint8)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """How often each key occurs at most, if that is very often; 0 for all others."""
        if not len(self.full):
            return np.zeros(len(keys), np.int64)
        found = []
        for cells in _cells(keys):
            at = np.minimum(np.searchsorted(self.full, cells), len(self.full) - 1)
            found.append(np.where(self.full[at] == cells, self.counts[at], 0))
        return np.minimum(*found)


def build_sketch(frame: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> Broadcast:
    """Merge the partitions' sketches of the 64-bit keys that ``keys_of`` yields into bits "counted twice or more"."""

    def marked(keys):
        cells = np.sort(np.concatenate(_cells(keys)))
        shards = cells // np.uint64(SHARD_CELLS)
        cuts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1]))
        within = (cells % np.uint64(SHARD_CELLS)).astype(np.uint16)
        parts = [within[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(cells)))]
        return pa.RecordBatch.from_arrays([pa.array(shards[cuts].astype(np.int32)), pa.array(parts, pa.binary())], ["shard", "cells"])

    def mark(batches):
        waiting, held = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                waiting.append(keys)
                held += len(keys)
                if held >= KEYS_TOGETHER:
                    yield marked(np.concatenate(waiting))
                    waiting, held = [], 0
        if held:
            yield marked(np.concatenate(waiting))

    def merge(batches):
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, cells in zip(batch["shard"].to_pylist(), batch["cells"]):
                np.add.at(counts.setdefault(shard, np.zeros(SHARD_CELLS, np.int64)), np.frombuffer(cells.as_buffer(), np.uint16), 1)
        for shard, n in counts.items():
            full = np.flatnonzero(n >= MANY_PLACES)
            parts = np.packbits(n > 1), full + shard * SHARD_CELLS, n[full]
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in parts)], ["shard", "cells", "full", "counts"])

    merged = frame.mapInArrow(mark, "shard int, cells binary").repartition(32, "shard").mapInArrow(merge, "shard int, cells binary, full binary, counts binary")
    bits = np.zeros((SKETCH_CELLS // SHARD_CELLS, SHARD_CELLS // 8), np.uint8)
    common = [np.zeros((2, 0), np.int64)]
    for shard, cells, full, counts in merged.toLocalIterator():
        bits[shard] = np.frombuffer(cells, np.uint8)
        common.append(np.stack([np.frombuffer(full, np.int64), np.frombuffer(counts, np.int64)]))
    full, counts = np.concatenate(common, axis=1)
    order = np.argsort(full)
    return frame.sparkSession.sparkContext.broadcast(Sketch(bits.reshape(-1), full[order].astype(np.uint64), counts[order]))


def maybe_repeated(sketch: Sketch, keys: np.ndarray) -> np.ndarray:
    """Which keys the sketch counts at least twice."""
    found = np.ones(len(keys), bool)
    for cells in _cells(keys):
        found &= (sketch.bits[cells >> np.uint64(3)] >> (np.uint64(7) - (cells & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return found


def _sliding(pick: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` consecutive values, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = pick(x[:-step], x[step:])
        have += step
    return x


@dataclass
class Windows:
    """How a corpus is cut: windows of ``length`` items, anchored at grams of ``gram`` items.

    ``items`` gives a block's items as 64-bit values and the first item of each text.
    """

    length: int
    gram: int
    items: Callable[[Block], tuple[np.ndarray, np.ndarray]]

    def anchors(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all grams, and for each window start the smallest of the grams inside."""
        at = np.arange(len(sums) - self.gram)
        grams = range_hash(sums, at, at + self.gram)
        return grams, _sliding(np.minimum, grams, self.length - self.gram + 1)

    def anchor_keys(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """One hash for each place where a gram is the anchor of some window."""
        for block in blocks(batch["text"], limit=COPIES_TOGETHER):
            values, first = self.items(block)
            starts = window_starts(first, self.length)
            if len(starts):
                grams, lowest = self.anchors(prefix_hash(values))
                width = self.length - self.gram + 1
                reach = np.zeros(len(lowest) + 2 * (width - 1), np.uint64)
                reach[starts + width - 1] = lowest[starts]
                yield grams[_sliding(np.maximum, reach, width) == grams]


def _repeated(hashes: np.ndarray, groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur more than once (within their group), and which are the first of their kind."""
    if groups is not None:
        hashes = mix(hashes ^ groups)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    if groups is not None:
        same &= groups[order][1:] == groups[order][:-1]
    repeated, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, ~later


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds [a, b) of the runs that begin where ``breaks`` is true."""
    a = np.flatnonzero(breaks)
    return a, np.append(a[1:], len(breaks))


_RUN = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("anchor", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("body", pa.binary()), ("places", pa.binary())])


def _rows(ids, keys, anchors, starts, stops, bodies, places=None) -> pa.RecordBatch:
    places = [None] * len(bodies) if places is None else places
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip((ids, keys, anchors, starts, stops, bodies, places), _RUN)], schema=_RUN)


def repeated_spans(
    docs: DataFrame,
    windows: Windows,
    pack: Callable[[Block, np.ndarray, int, int], bytes],
    unpack: Callable[[bytes], np.ndarray],
    exchange: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Spans of items covered by repeated windows, one row per text that has any.

    ``docs`` has doc_id and text.  ``pack`` turns the windows starting at items [a, b) into
    the bytes that travel (given the block, its window hashes, a and b); ``unpack`` turns a buffer of
    joined bodies back into one hash per window.  ``exchange`` brings rows with equal anchors together
    and sorts them.  Returns doc_id, text_key and ``spans``, an array of (start, stop) counted in items
    of the text; spans may touch or overlap.
    """
    sketch = build_sketch(docs.select("text"), windows.anchor_keys)

    def candidates(batches):
        for batch in batches:
            ids, text_keys = batch["doc_id"], batch["text_key"].to_numpy()
            for block in blocks(batch["text"], limit=COPIES_TOGETHER):
                values, first = windows.items(block)
                at = window_starts(first, windows.length)
                if not len(at):
                    continue
                sums = prefix_hash(values)
                anchor = windows.anchors(sums)[1][at]
                new = np.append(True, (np.diff(at) != 1) | (anchor[1:] != anchor[:-1]))
                doc = np.searchsorted(first, at, "right") - 1
                new[1:] |= doc[1:] != doc[:-1]
                a, _ = _runs(new)
                keep = np.repeat(maybe_repeated(sketch.value, anchor[a]), np.diff(np.append(a, len(at))))
                at, anchor, doc, new = at[keep], anchor[keep], doc[keep], new[keep]
                if not len(at):
                    continue
                hashes = range_hash(sums, at, at + windows.length)
                settled, original = _repeated(hashes)
                rows = ids.slice(block.first, block.rows)
                known = np.flatnonzero(settled)
                if len(known):
                    a, b = _runs(np.append(True, (np.diff(at[known]) != 1) | (np.diff(doc[known]) != 0)))
                    d, start, stop = doc[known[a]], at[known[a]], at[known[b - 1]] + windows.length
                    yield _rows(rows.take(pa.array(d)), text_keys[block.first + d], text_keys[block.first + d], start - first[d], stop - first[d], [None] * len(d))
                a, b = _runs(new)
                ask = np.add.reduceat(original, a, dtype=np.int64) > 0
                a, b = a[ask], b[ask]
                places = sketch.value.places(anchor[a])
                if places.any():
                    # Of windows that are equal within the block, one asks for all.
                    run = np.repeat(np.flatnonzero(places), (b - a)[places > 0])
                    window = np.concatenate([np.arange(i, j) for i, j in zip(a[places > 0].tolist(), b[places > 0].tolist())])
                    run, window = run[original[window]], window[original[window]]
                    part = hashes[window] % (places[run] // (MANY_PLACES // 10) + 1).astype(np.uint64)
                    order = np.lexsort((window, part, run))
                    run, window, part = run[order], window[order], part[order]
                    i, j = _runs(np.append(True, (np.diff(run) != 0) | (part[1:] != part[:-1])))
                    d, start = doc[window[i]], at[a[run[i]]]
                    offsets = (at[window] - at[a[run]]).astype(np.int32)
                    yield _rows(
                        rows.take(pa.array(d)), text_keys[block.first + d], mix(anchor[window[i]] + mix(part[i] + np.uint64(1))).view(np.int64), start - first[d], start - first[d],
                        [hashes[window[x:y]].tobytes() for x, y in zip(i.tolist(), j.tolist())], [offsets[x:y].tobytes() for x, y in zip(i.tolist(), j.tolist())],
                    )
                    a, b = a[places == 0], b[places == 0]
                if len(a):
                    d = doc[a]
                    bodies = [pack(block, hashes[i:j], s, s + j - i) for i, j, s in zip(a.tolist(), b.tolist(), at[a].tolist())]
                    yield _rows(rows.take(pa.array(d)), text_keys[block.first + d], anchor[a].view(np.int64), at[a] - first[d], at[b - 1] + 1 - first[d], bodies)

    def compare(batches):
        for table in whole_groups(batches, "anchor"):
            asked = table["body"].is_valid().to_numpy()
            if not asked.all():
                yield from table.filter(pa.array(~asked)).select(["doc_id", "text_key", "start", "stop"]).to_batches()
            table = table.filter(pa.array(asked))
            if not len(table):
                continue
            # Runs come first, then the windows of common anchors, which bring their fingerprints and places.
            dealt = table["places"].is_valid()
            runs, parts = table.filter(pc.invert(dealt)), table.filter(dealt)
            table = pa.concat_tables([runs, parts])
            start, n = table["start"].to_numpy(), (runs["stop"].to_numpy() - runs["start"].to_numpy()).astype(np.int64)
            offsets = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            hashes = unpack(runs["body"]) if len(runs) else np.zeros(0, np.uint64)
            if len(parts):
                hashes = np.append(hashes, np.frombuffer(b"".join(x.as_buffer() for x in parts["body"]), np.uint64))
                offsets = np.append(offsets, np.frombuffer(b"".join(x.as_buffer() for x in parts["places"]), np.int32))
                n = np.append(n, pc.binary_length(parts["places"]).to_numpy() // 4)
            row = np.repeat(np.arange(len(table)), n)
            repeated, _ = _repeated(hashes, table["anchor"].to_numpy().view(np.uint64)[row])
            found = np.flatnonzero(repeated)
            if len(found):
                row, where = row[found], (start[row] + offsets)[found]
                a, b = _runs(np.append(True, (np.diff(where) != 1) | (np.diff(row) != 0)))
                spans = table.select(["doc_id", "text_key"]).take(pa.array(row[a]))
                spans = spans.append_column("start", pa.array(where[a], pa.int32())).append_column("stop", pa.array(where[b - 1] + windows.length, pa.int32()))
                yield from spans.to_batches()

    keyed = docs.select(F.col("doc_id").cast("long"), text_key(docs["text"]).alias("text_key"), "text")
    runs = keyed.mapInArrow(candidates, "doc_id long, text_key long, anchor long, start int, stop int, body binary, places binary")
    spans = exchange(runs).mapInArrow(compare, "doc_id long, text_key long, start int, stop int")
    return spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 10_000) -> Iterator[pa.Table]:
    """Cut batches sorted by ``key`` into tables of some ``rows`` rows or more that never split a key."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for cut in (batch.slice(i, rows) for i in range(0, len(batch), rows)):
            keys = cut[key].to_numpy(zero_copy_only=False)
            others = np.flatnonzero(keys != keys[-1])
            last = int(others[-1]) + 1 if len(others) else 0
            if last or (waiting and waiting[-1][key][-1].as_py() != keys[0]):
                if table := [*waiting, *([cut.slice(0, last)] if last else [])]:
                    yield pa.Table.from_batches(table)
                waiting = []
            waiting.append(cut.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def with_spans(docs: DataFrame, spans: DataFrame, column: str = "spans") -> DataFrame:
    """Put each text's spans beside it, as ``column``; the spans are the built side, so texts need no sort."""
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias(column)).hint("shuffle_hash")
    same = docs["doc_id"].cast("long").eqNullSafe(spans["_id"]) & (text_key(docs["text"]) == spans["_key"])
    return docs.drop(column).join(spans, same, "left").drop(spans["_id"], spans["_key"])


def text_key(text: Column) -> Column:
    """A fingerprint that tells texts apart whose ids are equal or missing; null is an empty text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
