"""The prefix trie of conversations: what they share, where they part, and what a prefix cache would save.

A node is a distinct sequence of first turns; the root is the empty one.  Turns are hashed where they are read, and a
node is known by its depth and the combined hashes of its turns, so no text is shuffled and no conversation is gathered:

1. Identical conversations become one weighted sequence, named after the smallest of them; their ids are its end list.
2. Sequences that are proper prefixes of others leave by an anti-join; the rest end in the leaves.
3. The prefixes of the weighted sequences are added up to nodes.
4. Sums over subtrees need no walk: each node is counted by one sequence, the one that names it, as a sum from the
   sequence's end up to each of its prefixes, and these sums are added up again.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NODE = ["depth", "low", "high"]
#: Parents with more than one in so many of all nodes as children are looked up apart.
LARGEST = 1_000


@dataclass
class Trie:
    """``nodes`` has a row per node, ``ends`` a row per conversation: its id and the node (depth, low, high) where it ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Turns are ordered by ``turn``, null first, and copies of a turn count as turns; turns with equal numbers have a
    fixed but arbitrary order.  A null role or text is empty.  ``conversations`` (conv_id) may name conversations without any turn;
    they end in the root.  Nodes have their key (depth, low, high: 128 bits of hashes), conv_id (the smallest
    conversation that passes), parent_conv_id (null for the root), n_convs, n_children, n_leaves (leaves in the subtree, the node
    included) and saved_chars: over the subtree, the characters of each node's last text that all but one of its
    conversations could take from a cache.  Without conversations there is no node.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = turns.select("conv_id", "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"), F.length(said[1]).alias("chars"))
    along = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = hashed.select("conv_id", F.row_number().over(along).alias("depth"), "a", "b", "chars", F.lead(F.lit(False), 1, True).over(along).alias("last"))
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    prefix = lambda turn: F.bit_xor(F.xxhash64("depth", turn)).over(upto)
    placed = placed.select("conv_id", "depth", prefix("a").alias("low"), prefix("b").alias("high"), "chars", "last").checkpoint()

    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    turnless = ids.distinct().join(placed.where("last").select("conv_id"), "conv_id", "left_anti")
    root = [F.lit(0).alias("depth"), F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")]
    ends = placed.where("last").select("conv_id", *NODE).union(turnless.select("conv_id", *root)).checkpoint()

    sequences = ends.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id")).checkpoint()
    paths = placed.join(sequences.select("conv_id", "weight"), "conv_id").select("conv_id", "weight", *NODE, "chars", "last")
    paths = paths.union(sequences.select("conv_id", "weight", *root, F.lit(0), F.col("depth") == 0))
    leaves = sequences.join(paths.where("not last").select(*NODE).distinct(), NODE, "left_anti")
    paths = paths.join(leaves.select("conv_id", F.lit(1).alias("leaf")), "conv_id", "left")
    before = Window.partitionBy("conv_id").orderBy("depth")
    paths = paths.withColumns({"above_low": F.lag("low").over(before), "above_high": F.lag("high").over(before)}).checkpoint()

    # The turns of a path are those of its node, so any row serves.
    same = [F.any_value(c).alias(c) for c in ("chars", "above_low", "above_high")]
    nodes = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), *same)
    nodes = nodes.withColumn("above_depth", F.col("depth") - 1).checkpoint()
    named = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    saved = paths.join(named, ["conv_id", "depth"], "left").select(*NODE, F.sum(F.coalesce("saved", F.lit(0))).over(upward).alias("saved_chars"))
    saved = saved.groupBy(*NODE).agg(F.sum("saved_chars").alias("saved_chars"))

    children = nodes.where("depth > 0").groupBy(*[F.col(f"above_{c}").alias(c) for c in NODE]).agg(F.count("*").alias("n_children"))
    whole = nodes.join(saved, NODE).join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()
    return Trie(_with_parents(whole).select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), ends)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Nodes with their parent's conv_id.  At most ``LARGEST`` parents have more than that part of all nodes below them: these are broadcast."""
    parents = nodes.where("n_children > 0").select(*[F.col(c).alias(f"above_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"), "n_children")
    above, many = [f"above_{c}" for c in NODE], F.col("n_children") * LARGEST > nodes.count()
    large, small = F.broadcast(parents.where(many).drop("n_children")), parents.where(~many).drop("n_children")
    below = nodes.where("depth > 0")
    looked_up = below.join(large, above).unionByName(below.join(large, above, "left_anti").join(small, above))
    return looked_up.unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))


def end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each node's end list, its ids in ascending order with commas between: depth, low, high, sha256.

    Ids run through the hash as they come from a sorted partition, so that a long list is never held in memory.
    """

    def digest(batches):
        node, state = None, None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in NODE], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)] if len(keys) else []
            done = []
            for a, b in zip(starts, starts[1:]):
                text = ",".join(map(str, batch["conv_id"].slice(a, b - a).to_pylist())).encode()
                if (key := tuple(keys[a].tolist())) == node:
                    state.update(b"," + text)
                else:
                    if state:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(text)
            if done:
                yield _digests(done)
        if state:
            yield _digests([(*node, state.hexdigest())])

    ordered = ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(digest, "depth int, low long, high long, sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [*NODE, "sha256"])
