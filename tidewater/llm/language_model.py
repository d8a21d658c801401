"""Score documents with a gated recurrent language model that is trained on the corpus itself.

Every distinct training token and its count come from Spark.  The most frequent tokens are the model's
vocabulary, sorted into classes of about equal weight; all others share the class of rare tokens and are
told apart by their counts.  A token's probability is that of its class times its own within the class, both
softmaxes over the network's state, so it costs about two square roots of the vocabulary instead of all of it.

Training is data-parallel: in each round every partition runs truncated backpropagation over its own
documents from the same start, and the results are averaged by the number of tokens.  For scoring, the state
is carried from window to window, so a document's log-likelihood covers its whole text.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import Block, blocks, find_words, mix, word_hashes
from tidewater.sources.tables import read_table

#: Tokens that the network tells apart at least; in a large corpus it is the square root of all its tokens.
VOCABULARY = 1024
#: Tokens whose counts every task has at hand at least, some 4 MB; rarer ones are looked up by a join.
LISTED = 1 << 18
STATE = 8
#: Steps between which training cuts the gradient; scoring has no such cut.
WINDOW = 16
LANES = 1024
#: Tokens whose chances of all classes are worked out together, so that they stay in a core's cache.
TOKENS_AT_HAND = 1024
#: Tokens that a task runs through the network at a time.
TOGETHER = 2_000_000
ROUNDS = 2
END = mix(np.array([0x656E64], np.uint64))[0]


def tokens_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, lower-cased, with an end after each text's last word; and each text's first token."""
    words = find_words(block)
    hashes = word_hashes(block, words, lower=True)
    return np.insert(hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token occurs: token (its 64-bit hash) and count."""

    def count(batches):
        for batch in batches:
            for block in blocks(batch["text"], limit=8_000_000):
                token, n = np.unique(tokens_of(block)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "count"])

    return docs.select("text").mapInArrow(count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))


def token_groups(texts: pa.Array, ids: Callable[[np.ndarray], tuple]) -> Iterator[tuple]:
    """``ids`` of the tokens of many texts at a time: the first row, each text's first token, and the arrays."""
    start, rows, parts, bounds, held = 0, 0, [], [np.zeros(1, np.int64)], 0
    for block in blocks(texts, limit=1_000_000):
        found, first = tokens_of(block)
        parts.append(ids(found))
        bounds.append(first[1:] + held)
        held += len(found)
        rows += block.rows
        if held >= TOGETHER:
            yield start, np.concatenate(bounds), *(np.concatenate(x) for x in zip(*parts))
            start, parts, bounds, held = rows, [], [np.zeros(1, np.int64)], 0
    if parts:
        yield start, np.concatenate(bounds), *(np.concatenate(x) for x in zip(*parts))


class Network:
    """A gated recurrent unit with a class-factored softmax, as NumPy arrays in ``weights``.

    ``class`` and ``word`` have a bias as last row or column, which states meet with a constant one.
    """

    def __init__(self, sizes: np.ndarray, weights: dict[str, np.ndarray] | None = None, state: int = STATE):
        """``sizes``: how many tokens each class has; the last class is the rare tokens', with one entry."""
        self.sizes, self.state, self.first = sizes, state, np.append(0, np.cumsum(sizes))
        self.class_of = np.repeat(np.arange(len(sizes)), sizes)
        draw = np.random.default_rng(7).normal
        n = int(self.first[-1])
        self.weights = weights or {k: draw(0, 0.1, s).astype(np.float32) for k, s in {
            "in": (n, 3 * state), "gates": (state, 2 * state), "new": (state, state), "class": (state, len(sizes)), "word": (state, n)}.items()}
        if not weights:
            self.weights["class"] = np.pad(self.weights["class"], ((0, 1), (0, 0)))
            self.weights["word"] = np.pad(self.weights["word"].T, ((0, 0), (0, 1)))

    def read(self, tokens: np.ndarray, fresh: np.ndarray, cuts: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """Read some steps of all lanes; step i has the tokens from ``cuts[i]`` on, and ``fresh`` is 0 where a text begins.

        Returns the lanes' last states and, for every token, the state before it, both gates and the new content.
        """
        w, s = self.weights, self.state
        x = w["in"][tokens]
        before, new = np.empty((len(tokens), s), np.float32), np.empty((len(tokens), s), np.float32)
        gates = np.empty((len(tokens), 2 * s), np.float32)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            h = np.multiply(h[: b - a], fresh[a:b], out=before[a:b])
            gate = x[a:b, : 2 * s] + h @ w["gates"]
            np.exp(np.negative(gate, out=gate), out=gate)
            gate += 1
            gate = np.reciprocal(gate, out=gates[a:b])
            content = np.tanh(x[a:b, 2 * s :] + (gate[:, s:] * h) @ w["new"], out=new[a:b])
            h = content + gate[:, :s] * (h - content)
        return h, before, gates[:, :s], gates[:, s:], new

    def back(self, fresh: np.ndarray, cuts: np.ndarray, seen: tuple[np.ndarray, ...], d_before: np.ndarray) -> np.ndarray:
        """The gradient of what every token put into the gates and the new content, given that of the states before it.

        It is cut every ``WINDOW`` steps.
        """
        w, s = self.weights, self.state
        _, before, keep, reset, new = seen
        to_new, to_keep, to_reset = (1 - keep) * (1 - new * new), (before - new) * keep * (1 - keep), before * reset * (1 - reset)
        out = np.empty((len(before), 3 * s), np.float32)
        gates, content = np.ascontiguousarray(w["gates"].T), np.ascontiguousarray(w["new"].T)
        lanes = np.zeros((int(cuts[1] - cuts[0]), s), np.float32)
        for i in range(len(cuts) - 2, -1, -1):
            a, b = cuts[i], cuts[i + 1]
            if i % WINDOW == WINDOW - 1:
                lanes[:] = 0
            d, own = lanes[: b - a], out[a:b]
            d_reset = np.multiply(d, to_new[a:b], out=own[:, 2 * s :]) @ content
            np.multiply(d, to_keep[a:b], out=own[:, :s])
            np.multiply(d_reset, to_reset[a:b], out=own[:, s : 2 * s])
            d *= keep[a:b]
            d_reset *= reset[a:b]
            d += d_reset
            d += own[:, : 2 * s] @ gates
            d += d_before[a:b]
            d *= fresh[a:b]
        return out

    def predict(self, h: np.ndarray, target: np.ndarray, learn: Callable | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural-log probabilities of the targets, which must ascend, each given the state in its row of ``h``.

        With ``learn``, also returns the gradient of ``h``, and hands over those of the weights: name, rows and gradient.
        Only words of the targets' classes have one.
        """
        by_class, word, s = self.weights["class"], self.weights["word"], self.state
        own = np.ones((len(h), s + 1), np.float32)
        own[:, :s] = h
        group = self.class_of[target]
        right, right_word = by_class.T[group], word[target]
        out = np.einsum("ij,ij->i", own, right)
        back = right[:, :s].copy() if learn else None
        d_class = np.zeros_like(by_class)

        def spread(rows: slice, weights: np.ndarray) -> np.ndarray | None:
            """Take the sum over all choices off the rows' results; returns the gradient of ``weights`` that comes from it."""
            scores = own[rows] @ weights
            top = scores.max()
            if top > 60:  # far from the largest number that fits
                scores -= top
            np.exp(scores, out=scores)
            sums = scores @ np.ones(scores.shape[1], np.float32)
            out[rows] -= np.log(sums) + (top if top > 60 else 0)
            if learn:
                sums = 1 / sums[:, None]
                back[rows] -= (scores @ weights[:s].T) * sums
                return (own[rows] * sums).T @ scores

        for a in range(0, len(h), TOKENS_AT_HAND):
            found = spread(slice(a, a + TOKENS_AT_HAND), by_class)
            if learn:
                d_class -= found
        cuts = np.searchsorted(group, np.arange(len(self.sizes) + 1))
        several = self.sizes[group] > 1
        out += np.where(several, np.einsum("ij,ij->i", own, right_word), 0)
        if learn:
            back += right_word[:, :s] * several[:, None]
        classes = np.flatnonzero((np.diff(cuts) > 0) & (self.sizes > 1))
        held = np.append(0, np.cumsum(self.sizes[classes]))
        d_word = np.empty((held[-1], s + 1), np.float32) if learn else None
        for i, g in enumerate(classes.tolist()):
            found = spread(slice(cuts[g], cuts[g + 1]), word[self.first[g] : self.first[g + 1]].T)
            if learn:
                np.negative(found.T, out=d_word[held[i] : held[i + 1]])
        if learn:
            place = np.zeros(len(self.sizes), np.int64)
            place[classes] = held[:-1] - self.first[classes]
            start = np.flatnonzero(np.diff(target, prepend=-1))
            sums = np.add.reduceat(own, start)
            np.add.at(d_class.T, group[start], sums)
            start, sums = start[several[start]], sums[several[start]]
            d_word[target[start] + place[group[start]]] += sums
            learn("class", slice(None), d_class)
            learn("word", np.arange(held[-1]) - np.repeat(place[classes], self.sizes[classes]), d_word)
        return out, back


class Steps:
    """Moves weights along their gradients, each by a step that fits the recent size of its gradient.

    Rows without a gradient stay as they are.  Their record fades when they are next moved, by all the moments
    since, so the cost is that of the rows in use and not of the whole vocabulary.
    """

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.moment = weights, 0
        self.squares = {k: np.zeros_like(v) for k, v in weights.items()}
        self.moved = {k: np.zeros(len(v), np.int64) for k, v in weights.items()}

    def move(self, name: str, rows: np.ndarray | slice, gradient: np.ndarray, pace: float) -> None:
        fade = (0.95 ** (self.moment - self.moved[name][rows])).astype(np.float32)
        squares = self.squares[name][rows] * fade[:, None]
        squares += 0.05 * gradient * gradient
        self.squares[name][rows], self.moved[name][rows] = squares, self.moment
        np.sqrt(squares, out=squares)
        squares += 1e-5
        self.weights[name][rows] += np.float32(pace) * gradient / squares


def _lanes(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deal texts to lanes, longest first; returns the tokens step by step, longest lane first, and where each step starts."""
    sizes = np.diff(first)
    lanes = [[] for _ in range(min(LANES, len(sizes)))]
    length = [(0, i) for i in range(len(lanes))]
    for text in np.argsort(-sizes, kind="stable").tolist():
        n, lane = length[0]
        lanes[lane].append(text)
        heapq.heapreplace(length, (n + int(sizes[text]), lane))
    length = np.array([n for n, _ in sorted(length, key=lambda x: x[1])], np.int64)
    longest = np.argsort(-length, kind="stable")
    length = length[longest]
    order = np.array([t for i in longest for t in lanes[i]], np.int64)
    place = np.repeat(first[:-1][order] - np.append(0, np.cumsum(sizes[order])[:-1]), sizes[order]) + np.arange(first[-1])
    step = np.arange(first[-1]) - np.repeat(np.cumsum(length) - length, length)
    steps = np.append(0, np.cumsum(np.bincount(step)))
    out = np.empty_like(place)
    out[steps[step] + np.repeat(np.arange(len(length)), length)] = place
    return out, steps


def _stretches(steps: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of steps with about as many tokens as a window of all lanes: where few lanes are left, they are longer."""
    start, size = 0, WINDOW * int(steps[1])
    while start < len(steps) - 1:
        stop = max(start + 1, int(np.searchsorted(steps, steps[start] + size, "right")) - 1)
        yield start, stop
        start = stop


def _in_lanes(net: Network, ids: np.ndarray, first: np.ndarray):
    """The order in which lanes read the tokens, the tokens so ordered, 0 where a text begins, the steps and the first states."""
    place, steps = _lanes(first)
    fresh = np.ones((len(ids), 1), np.float32)
    fresh[first[:-1]] = 0
    return place, ids[place], fresh[place], steps, np.zeros((int(steps[1]), net.state), np.float32)


def log_likelihood(net: Network, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The natural-log probability of every token given all earlier ones of its text."""
    place, ids, fresh, steps, h = _in_lanes(net, ids, first)
    out = np.empty(len(ids))
    for start, stop in _stretches(steps):
        a, b = steps[start], steps[stop]
        h, before, *_ = net.read(ids[a:b], fresh[a:b], steps[start : stop + 1] - a, h)
        order = np.argsort(ids[a:b], kind="stable")
        out[place[a:b][order]] = net.predict(before[order], ids[a:b][order])[0]
    return out


def train_on(net: Network, ids: np.ndarray, first: np.ndarray, rate: float, steps_of: Steps) -> None:
    """One pass of truncated backpropagation over some texts; ``steps_of`` keeps each weight's step size.

    Every token is read and predicted once, from the state that all earlier tokens of its text left.  Weights
    move after about equally many tokens, so the ends of long texts, where few lanes still run, weigh no more than other text.
    """
    _, ids, fresh, steps, h = _in_lanes(net, ids, first)
    lanes, s = len(h), net.state
    for start, stop in _stretches(steps):
        cuts = steps[start : stop + 1]
        a, b = cuts[0], cuts[-1]
        token, new_text, cuts, total = ids[a:b], fresh[a:b], cuts - a, b - a
        seen = net.read(token, new_text, cuts, h)
        h, before, _, reset, _ = seen
        order = np.argsort(token, kind="stable")
        token = token[order]
        gradients = []
        back = np.empty_like(before)
        back[order] = net.predict(before[order], token, lambda *found: gradients.append(found))[1]
        d = net.back(new_text, cuts, seen, back)
        read = np.flatnonzero(np.diff(token, prepend=-1))
        gradients += [
            ("in", token[read], np.add.reduceat(d[order], read)),
            ("gates", slice(None), before.T @ d[:, : 2 * s]),
            ("new", slice(None), (reset * before).T @ d[:, 2 * s :]),
        ]
        steps_of.moment += 1
        for name, rows, gradient in gradients:
            steps_of.move(name, rows, gradient / np.float32(total), rate * total / (lanes * WINDOW))


def _packed(weights: dict[str, np.ndarray]) -> bytes:
    file = io.BytesIO()
    np.savez(file, **weights)
    return file.getvalue()


class Vocabulary:
    """The model's tokens, most frequent first, in classes of about equal weight; everything else is rare."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, rare: int):
        classes = max(32, int(len(tokens) ** 0.5))
        share = np.cumsum(counts) / max(1, counts.sum())
        group = np.minimum((share - counts / max(1, counts.sum()) / 2) * classes, classes - 1).astype(int)
        self.sizes = np.append(np.unique(group, return_counts=True)[1], 1)
        self.counts = np.append(counts, rare).astype(float)
        self.order = np.argsort(tokens)
        self.sorted = tokens[self.order]

    def ids(self, tokens: np.ndarray) -> np.ndarray:
        """A token's place in the vocabulary, or the last one for all rare tokens."""
        if not len(self.sorted):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.sorted, tokens), len(self.sorted) - 1)
        return np.where(self.sorted[at] == tokens, self.order[at], len(self.sorted))

    def network(self) -> Network:
        """An untrained network that starts from the tokens' frequencies."""
        net = Network(self.sizes)
        of_class = np.add.reduceat(self.counts + 1, net.first[:-1])
        net.weights["word"][:, -1] = np.log((self.counts + 1) / of_class[net.class_of])
        net.weights["class"][-1] = np.log(of_class / of_class.sum())
        return net


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Network:
    """Train on all texts, averaging the partitions' weights after every round."""
    net = vocabulary.network()
    for turn in range(rounds):
        start = docs.sparkSession.sparkContext.broadcast((vocabulary, net.weights))

        def learn(batches, start=start, rate=0.02 / (1 + 3 * turn)):
            words, weights = start.value
            own = Network(words.sizes, {k: v.copy() for k, v in weights.items()})
            steps, tokens = Steps(own.weights), 0
            for batch in batches:
                for _, first, ids in token_groups(batch["text"], lambda found: (words.ids(found),)):
                    train_on(own, ids, first, rate, steps)
                    tokens += len(ids)
            if tokens:
                yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([_packed(own.weights)], pa.binary())], ["tokens", "weights"])

        def average(batches):
            total, tokens = None, 0
            for batch in batches:
                for n, packed in zip(batch["tokens"].to_pylist(), batch["weights"]):
                    own = np.load(io.BytesIO(packed.as_buffer()))
                    total = {k: own[k].astype(float) * n + (0 if total is None else total[k]) for k in own}
                    tokens += n
            if tokens:
                yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([_packed({k: v / tokens for k, v in total.items()})], pa.binary())], ["tokens", "weights"])

        schema = "tokens long, weights binary"
        learned = docs.select("text").mapInArrow(learn, schema)
        fewer = max(1, int(learned.rdd.getNumPartitions() ** 0.5))
        for table in average(learned.repartition(fewer).mapInArrow(average, schema).repartition(1).mapInArrow(average, schema).toArrow().to_batches()):
            net = Network(vocabulary.sizes, {k: v.astype(np.float32) for k, v in np.load(io.BytesIO(table["weights"][0].as_buffer())).items()})
    return net


def score_texts(docs: DataFrame, training: DataFrame, vocabulary_size: int | None = None, listed: int = LISTED) -> DataFrame:
    """Log10 probabilities of every text, by the trained model and by plain token frequencies.

    ``docs`` has doc_id and text, ``training`` text; other columns are ignored.  Words are runs of
    characters between white space, with A-Z as a-z, and each text has an end as its last token, so a
    null or empty text has one token.  Counts are smoothed by one, and all unknown tokens together count
    as one more, in both scores.  Returns a row for each input row: doc_id, n_tokens, n_known (seen in
    training), train_tokens, base_score and score.
    """
    counts = count_tokens(training).checkpoint()
    n, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    vocabulary_size = vocabulary_size or max(VOCABULARY, int(n**0.5))
    top = counts.orderBy(F.desc("count"), "token").limit(max(listed, vocabulary_size)).toArrow()
    tokens, frequent = top["token"].to_numpy().view(np.uint64), top["count"].to_numpy()
    modelled = min(vocabulary_size, len(top))
    rare = n - int(frequent[:modelled].sum())
    vocabulary = Vocabulary(tokens[:modelled], frequent[:modelled], rare)
    net = train(training, vocabulary)
    order = np.argsort(tokens)
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, net.weights, tokens[order], np.log10(frequent[order] + 1.0)))
    of_rare = np.log10(rare + distinct - modelled + 1.0)

    def score(batches):
        words, weights, known, log_count = model.value
        network = Network(words.sizes, weights)

        def look_up(found):
            at = np.minimum(np.searchsorted(known, found), max(0, len(known) - 1))
            here = known[at] == found if len(known) else np.zeros(len(found), bool)
            return words.ids(found), np.where(here, log_count[at], 0.0) if len(known) else np.zeros(len(found)), here, found

        for batch in batches:
            for start, first, ids, frequency, here, found in token_groups(batch["text"], look_up):
                rows = len(first) - 1
                text = np.repeat(np.arange(rows), np.diff(first))
                chance = log_likelihood(network, ids, first) / np.log(10) + np.where(ids == len(words.sorted), frequency - of_rare, 0.0)
                add = lambda x: np.bincount(text, x, minlength=rows)
                unlisted = pa.ListArray.from_arrays(np.append(0, np.cumsum(add(~here))).astype(np.int32), found[~here].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(start, rows), batch["doc_id"].slice(start, rows), pa.array(np.diff(first)),
                     pa.array(add(here).astype(np.int64)), pa.array(add(frequency)), pa.array(add(chance)), unlisted],
                    ["row", "doc_id", "n_tokens", "n_known", "base", "score", "unlisted"],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    rows = rows.mapInArrow(score, "row long, doc_id long, n_tokens long, n_known long, base double, score double, unlisted array<long>").checkpoint()
    # Tokens that are too rare for the list look their counts up in the whole table.
    seen = rows.select("row", F.explode("unlisted").alias("token")).join(counts, "token")
    seen = seen.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("add"))
    more, add = F.coalesce("more", F.lit(0)), F.coalesce("add", F.lit(0.0))
    return rows.join(seen, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + more).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + add - F.col("n_tokens") * F.lit(float(np.log10(n + distinct + 1.0)))).alias("base_score"),
        (F.col("score") + add).alias("score"),
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model that never learns from those whose CRC-32 of the id leaves 2 by 7."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
