"""Link documents whose sets of word shingles overlap enough, and group them by links.

Two sets with a Jaccard similarity of ``percent`` differ in a bounded number of shingles.  Within a band of set
sizes, each set is therefore cut into more segments (by hash) than there can be differences: sets that are
linked share some whole segments.  That finds every link without comparing all documents:

1. Documents with equal sets become one.
2. Sets that share enough segments are put in the same cluster.  Each document leaves out as many
   shared segments as linked documents have to spare, in one order for all, so a common passage joins few.
3. Clusters are compared in tiles of a size band, first by bitmap signatures alone.  They bound the overlap of
   two sets from above, so documents that cannot reach the threshold leave and large clusters fall apart.
4. What is left is tiled again, now with the sorted arrays, and pairs that pass the bound are intersected.
   Pairs that are already connected need no comparison, so a tile returns fewer links than it has documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.repeats import build_sketch, maybe_repeated, text_key, whole_groups
from tidewater.llm.text import blocks, find_words, mix, prefix_hash, range_hash, window_starts, word_hashes
from tidewater.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
#: Documents of a cluster and size band that are compared as one tile, by signatures and by whole sets.
SIGNATURE_TILE, TILE = 4_000, 1_000
#: A signature has at least so many bits, and two for each shingle.
SIGNATURE_BITS = 1_024
_SEGMENT, _BAND = np.uint64(0xA0761D6478BD642F), 0xE7037ED1A0B428DB


def shingle_sets(texts: pa.Array, length: int):
    """The sorted distinct shingle hashes of each text; all words as one shingle if there are fewer than ``length``."""
    for block in blocks(texts):
        words = find_words(block)
        sums = prefix_hash(word_hashes(block, words, lower=True))
        at = window_starts(words.first, length)
        hashes = range_hash(sums, at, at + length)
        cuts = np.searchsorted(at, words.first)
        for i, n in enumerate(np.diff(words.first).tolist()):
            if n >= length:
                found = np.sort(hashes[cuts[i] : cuts[i + 1]])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield range_hash(sums, words.first[i : i + 1], words.first[i + 1 : i + 2])[: min(n, 1)]


def band_edges(percent: int) -> np.ndarray:
    """Set sizes at which bands begin; a set's partners are in its own band or a neighbouring one."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def segment_keys(hashes: np.ndarray, percent: int, edges: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Keys of a set's segments, and how many of the even and of the odd keys may be left out.

    Keys are even or odd by the size band that they serve.  Different sets that are linked have ``spare`` + 1
    segments of a band in common.  If each leaves out its first ``spare`` segments in the same order, empty ones
    before others, the last common segment stays with both.
    """
    own = int(np.searchsorted(edges, len(hashes), "right")) - 1
    keys, leave = [], [0, 0]
    spread = np.append(np.uint64(0), np.cumsum(mix(hashes)))
    for band in (own, own + 1) if len(hashes) else ():
        differences = (100 - percent) * 2 * (int(edges[band + 1]) - 1) // (100 + percent)
        if not differences:
            continue
        spare = 1 + differences // 4
        segments = differences + 1 + spare
        segment = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        a = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        salt = np.uint64(_BAND * (band + 1) & (1 << 64) - 1)
        found = mix(spread[np.append(a[1:], len(hashes))] - spread[a] + segment[a] * _SEGMENT + salt)
        empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), segment[a])
        found = np.append(found, mix(~(empty[spare:] * _SEGMENT + salt)))
        keys.append(found & ~np.uint64(1) | np.uint64(band & 1))
        leave[band & 1] = max(spare - len(empty), 0)
    return (np.concatenate(keys) if keys else np.zeros(0, np.uint64)), leave


def fingerprint(hashes: np.ndarray) -> int:
    """One signed 64-bit number for a set; 0 for the empty set."""
    return int(mix(hashes).sum(dtype=np.uint64).view(np.int64))


def _keys_of_sets(batches, length: int, percent: int):
    """The segment keys of every set, each with the set's fingerprint; a set that a task meets again is passed over."""
    edges, seen = band_edges(percent), set()
    for batch in batches:
        for part in (batch.slice(a, 1_000) for a in range(0, len(batch), 1_000)):
            sets, keys, leave = [], [np.zeros(0, np.uint64)], []
            for hashes in shingle_sets(part["text"], length):
                low = fingerprint(hashes)
                if low in seen:
                    continue
                seen.add(low)
                found, spare = segment_keys(hashes, percent, edges)
                sets.append((low, len(found)))
                keys.append(found)
                leave.append(np.array(spare, np.int32)[(found & np.uint64(1)).astype(np.int64)])
            if sets:
                low, n = np.array(sets, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(low, n)), pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(leave))], ["low", "key", "leave"])


def signature(hashes: np.ndarray) -> np.ndarray:
    """A bitmap with one bit set for each shingle; its length is a power of two that grows with the set."""
    n = max(SIGNATURE_BITS, 1 << (2 * len(hashes)).bit_length())
    bits = np.zeros(n, bool)
    bits[hashes & np.uint64(n - 1)] = True
    return np.packbits(bits).view(np.uint64)


def spanning_links(sizes: np.ndarray, bits: list[np.ndarray], percent: int, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links between some sets, as few as connect all that are connected.

    Without ``sets``, every pair that the signatures do not rule out counts as linked.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, bits = sizes[order], [bits[i] for i in order]
    group, links = np.arange(len(sizes)), []
    if sets:
        sets = [sets[i] for i in order]
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
    width = first = 0
    for i in range(len(sizes) - 1):
        if len(bits[i]) != width:  # larger signatures fold to the length of this one
            width, first = len(bits[i]), i
            folded = np.stack([np.bitwise_or.reduce(x.reshape(-1, width)) for x in bits[i:]])
            filled = np.bitwise_count(folded).sum(axis=1, dtype=np.int64)
        j = np.arange(i + 1, np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        j = j[group[j] != group[i]]
        if not len(j):
            continue
        common = np.bitwise_count(folded[i - first] & folded[j - first]).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(sizes[i] - filled[i - first], sizes[j] - filled[j - first])
        j = j[100 * most >= percent * (sizes[i] + sizes[j] - most)]
        if sets:
            if len(j) > 8:  # count the shared shingles with all of them at once
                marks = np.zeros(int(flat.max()) + 1, np.int64)
                marks[flat[starts[i] : starts[i] + sizes[i]]] = 1
                shared = np.add.reduceat(marks[flat], starts)[j]
            else:
                shared = np.array([len(np.intersect1d(sets[i], sets[x], assume_unique=True)) for x in j.tolist()], np.int64)
            j = j[100 * shared >= percent * (sizes[i] + sizes[j] - shared)]
        for x in j.tolist():
            if group[x] != group[i]:
                links.append((int(order[i]), int(order[x])))
                group[group == group[x]] = group[i]
    return links


def link_documents(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of every document under links of ``percent`` Jaccard similarity or more.

    Takes doc_id and text and ignores other columns.  Returns a row for each input row: row (a number of
    its own), doc_id, text_key, n_shingles, component_id (the smallest doc_id of the group) and first, true for one
    row of each group.  Null and empty texts have no shingles and are alone.  A null doc_id counts for
    links but never names a group unless no other id is there.
    """
    edges = band_edges(percent)
    texts = docs.select("doc_id", "text")

    def describe(batches):
        for batch in batches:
            for part in (batch.slice(a, 1_000) for a in range(0, len(batch), 1_000)):
                size, low, high, bits = [], [], [], []
                for hashes in shingle_sets(part["text"], length):
                    size.append(len(hashes))
                    low.append(fingerprint(hashes))
                    high.append(fingerprint(mix(hashes) ^ _SEGMENT))
                    bits.append(signature(hashes).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"], part["text_key"], pa.array(size, pa.int64()), pa.array(np.searchsorted(edges, size, "right"), pa.int32()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(bits, pa.binary())],
                    ["row", "doc_id", "text_key", "n_shingles", "band", "low", "high", "bits"],
                )

    numbered = texts.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text_key(texts["text"]).alias("text_key"), "text")
    sets = numbered.mapInArrow(describe, "row long, doc_id long, text_key long, n_shingles long, band int, low long, high long, bits binary").checkpoint()

    same = sets.where("n_shingles > 0").groupBy("low", "high").agg(F.min("row").alias("root"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = sets.where("n_shingles > 0").select("row", "low", "high").join(same, ["low", "high"]).where("row <> root").select(F.col("row").alias("a"), F.col("root").alias("b"))
    copies = copies.checkpoint()
    single = sets.join(copies.select(F.col("a").alias("row")), "row", "left_anti")

    # Keys are many, so they are made from the texts here and never kept.  Equal sets from several tasks count once.
    keyed = texts.select("text").mapInArrow(lambda batches: _keys_of_sets(batches, length, percent), "low long, key long, leave int")
    along = Window.partitionBy("key").orderBy("low")
    keyed = keyed.withColumn("before", F.lag("low").over(along)).where("before is null or before <> low")
    # The first set of those with equal keys; reading along the order, no group is ever held.
    shared = keyed.select("*", F.first("low").over(along).alias("centre"), F.lead("low").over(along).alias("next")).where("low <> centre or next is not null")
    place = F.row_number().over(Window.partitionBy("low", F.expr("key & 1")).orderBy("key"))
    shared = shared.withColumn("place", place).where("place > leave and low <> centre").select(F.col("low").alias("a"), F.col("centre").alias("b"))
    clusters = connected_components(shared).withColumnRenamed("node", "low")
    signed = _tiles(single.select("row", "low", "band", "n_shingles", "bits").join(clusters, "low").drop("low"), SIGNATURE_TILE)
    clusters = connected_components(_links_in_tiles(signed, percent)).withColumnRenamed("node", "row")
    members = _tiles(single.select("row", "doc_id", "text_key", "band").join(clusters, "row"), TILE)
    links = _links_in_tiles(_with_sets(texts, members.checkpoint(), length), percent)

    groups = connected_components(links.union(copies))
    placed = sets.select("row", "doc_id", "text_key", "n_shingles").join(groups.withColumnRenamed("node", "row"), "row", "left")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    names = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("name"), F.min_by("row", order).alias("keeper"))
    placed = placed.join(names, "root", "left")
    first = (F.coalesce("keeper", "row") == F.col("row")).alias("first")
    return placed.select("row", "doc_id", "text_key", "n_shingles", F.coalesce("name", "doc_id").alias("component_id"), first)


def _tiles(members: DataFrame, most: int) -> DataFrame:
    """Each document of a cluster (rows with equal ``root``) once for every tile or pair of tiles that it is compared in."""
    sizes = members.groupBy("root", "band").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / most).cast("int")
    per_root = sizes.groupBy("root").agg(F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("band", parts.alias("parts")))).alias("parts"))
    members = members.join(per_root, "root")
    members = members.withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")[F.col("band")]).cast("int"))
    pair = lambda low, a, high, b: f"struct({low} as low, {a} as a, {high} as high, {b} as b)"
    tiles = F.expr(f"""
        if(all <= {most}, array({pair(0, 0, 0, 0)}), concat(
            transform(sequence(0, parts[band] - 1), x -> {pair('band', 'least(x, part)', 'band', 'greatest(x, part)')}),
            if(parts[band + 1] is null, array(), transform(sequence(0, parts[band + 1] - 1), x -> {pair('band', 'part', 'band + 1', 'x')})),
            if(parts[band - 1] is null, array(), transform(sequence(0, parts[band - 1] - 1), x -> {pair('band - 1', 'x', 'band', 'part')}))))""")
    tiled = members.withColumn("tile", F.explode(tiles)).withColumn("tile", F.xxhash64("root", "tile"))
    return tiled.drop("root", "band", "all", "parts", "part")


def _with_sets(texts: DataFrame, tiled: DataFrame, length: int) -> DataFrame:
    """Tiles with shingle sets, which are made anew for members only, so that they are never kept for all texts."""
    twice = lambda batch: [np.repeat(batch["text_key"].to_numpy().view(np.uint64), 2)]
    wanted = build_sketch(tiled.select("text_key").distinct(), twice)  # keys marked twice pass the sketch

    def sets_of(batches):
        for batch in batches:
            batch = batch.filter(pa.array(maybe_repeated(wanted.value, batch["text_key"].to_numpy().view(np.uint64))))
            for part in (batch.slice(a, 1_000) for a in range(0, len(batch), 1_000)):
                found = [x.tobytes() for x in shingle_sets(part["text"], length)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_key"], pa.array(found, pa.binary())], ["_id", "_key", "shingles"])

    keyed = texts.select(F.col("doc_id").cast("long"), text_key(texts["text"]).alias("text_key"), "text")
    sets = keyed.mapInArrow(sets_of, "_id long, _key long, shingles binary").dropDuplicates(["_id", "_key"])
    return sets.join(tiled, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key"))).select("row", "shingles", "tile")


def _links_in_tiles(tiled: DataFrame, percent: int) -> DataFrame:
    """Links within tiles, by shingle sets if they are there and else by what signatures allow."""

    signed = "bits" in tiled.columns

    def compare(batches):
        for table in whole_groups(batches, "tile", rows=1_000):
            tile, rows = table["tile"].to_numpy(), table["row"].to_numpy()
            values = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["bits" if signed else "shingles"]]
            cuts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])).tolist() + [len(tile)]
            for a, b in zip(cuts, cuts[1:]):
                if b - a < 2:
                    continue
                if signed:
                    found = spanning_links(table["n_shingles"].to_numpy()[a:b], values[a:b], percent)
                else:
                    sets = values[a:b]
                    found = spanning_links(np.array([len(x) for x in sets]), [signature(x) for x in sets], percent, sets)
                if found:
                    i, j = np.array(found).T + a
                    yield pa.RecordBatch.from_arrays([pa.array(rows[i]), pa.array(rows[j])], ["a", "b"])

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long")


def drop_near_duplicates(docs: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest doc_id, with all columns of ``docs``.

    Texts without words have no near-duplicates and stay, but of rows with equal id and text one is kept.
    """
    kept = link_documents(docs, length, percent).where("first").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    rows = docs.withColumn("_key_of_text", text_key(docs["text"]))
    rows = rows.join(kept, rows["doc_id"].eqNullSafe(kept["_id"]) & (rows["_key_of_text"] == kept["_key"]), "left_semi")
    return rows.dropDuplicates(["doc_id", "_key_of_text"]).drop("_key_of_text")


def similarity_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document under links of 85 % of its four-word shingles."""
    return link_documents(read_table(spark, root, "documents"), 4, 85).select("doc_id", "n_shingles", "component_id")
