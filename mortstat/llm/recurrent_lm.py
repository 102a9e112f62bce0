"""Scoring documents with a gated recurrent language model.

The model reads a document word by word, carries its state from window to window up
to the end, and gives the log-probability of the whole text. Its output softmax is
factored: first the word's class, then the word in its class. Frequent words have
classes with weights of their own. All rarer words form one more class, in which a
word's share follows its count in the whole training corpus, so the model covers every
word, unseen ones too, and its probabilities sum to one.

Counts and recurrent weights are learned from all training documents. The weights are
fitted in rounds: every task runs truncated backpropagation over documents of its own
from the current weights, and the tasks' weights are averaged by their numbers of
tokens. The number of classes grows with the vocabulary.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortstat.llm.word_hash import word_hashes

#: Stands for the end of a text among the hashes of words.
END = np.uint64(0x5D1A6E0F00D5EED5)


def _texts_as_tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as hashes of their words, each text closed by ``END``: (first text, tokens, bounds)."""
    for first, words, bounds in word_hashes(texts):
        yield first, np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def token_counts(documents: DataFrame, held: int = 2_000_000) -> DataFrame:
    """How often each token occurs in all texts: token bigint, n bigint.

    Every task adds up its own tokens first and passes them on when it holds ``held``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting: list[np.ndarray] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            new, n = np.unique(np.concatenate(waiting or [tokens[:0]]), return_counts=True)
            both, at = np.unique(np.concatenate([tokens, new]), return_inverse=True)
            return both, np.bincount(at, np.concatenate([counts, n]), len(both)).astype(np.int64)

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

        for rows in batches:
            for _, found, _ in _texts_as_tokens(rows.column(0)):
                waiting.append(found)
                if sum(map(len, waiting)) > held:
                    tokens, counts = merged()
                    waiting.clear()
                    if len(tokens) > held:
                        yield batch()
                        tokens, counts = tokens[:0], counts[:0]
        tokens, counts = merged()
        yield batch()

    texts = documents.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


@dataclasses.dataclass
class Vocabulary:
    """The most frequent tokens, sorted by hash, with their counts and ranks, and the totals over all tokens."""

    tokens: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    total: int
    distinct: int

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Index of each token, or -1."""
        if not len(self.tokens):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[at] == tokens, at, -1)


@dataclasses.dataclass
class Moments:
    """Adam's running means of the gradients and of their squares."""

    first: dict[str, np.ndarray]
    second: dict[str, np.ndarray]
    steps: int = 0

    @classmethod
    def of(cls, weights: dict[str, np.ndarray]) -> Moments:
        return cls(*({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2)))


class RecurrentModel:
    """A gated recurrent unit over words with a class-factored softmax.

    Word ids below ``classes * size`` are the frequent words by rank; the id after them
    is any rarer word, and the next one the beginning of a text. Weights of the three
    gates (keep, reset, new) lie one after another, so that each gate's numbers are one block.
    ``hidden`` is an even number.
    """

    def __init__(self, hidden: int = 32, classes: int = 32, size: int = 64, seed: int = 1):
        rnd = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return rnd.normal(0, 0.1, shape).astype(np.float32)

        self.hidden, self.classes, self.size = hidden, classes, size
        self.rare, self.begin = classes * size, classes * size + 1
        self.weights = {
            "input": normal(3 * (self.begin + 1), hidden),
            "state": normal(3, hidden, hidden),
            "class": normal(hidden, classes + 1),
            "class_bias": np.zeros(classes + 1, np.float32),
            "word": normal(classes, hidden, size),
            "word_bias": np.zeros((classes, size), np.float32),
        }

    def step(self, words: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading one more word in each lane, and what backpropagation needs."""
        x, g = self.weights["input"].take(self._rows(words), 0), state @ self.weights["state"]
        gates = x[:2]
        gates += g[:2]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        keep, reset = gates
        new = reset * g[2]
        new += x[2]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, (words, state, keep, reset, new, g[2])

    def _rows(self, words: np.ndarray) -> np.ndarray:
        """Rows of the input weights that hold these words, for each gate."""
        return np.arange(3)[:, None] * (self.begin + 1) + words

    def log_probs(self, states: np.ndarray, words: np.ndarray, learn: dict | None = None) -> np.ndarray | tuple:
        """Natural log-probability of each word (of the rare class for a rare one) after each state.

        With ``learn``, also adds the weights' gradients to it and returns the states' gradient.
        """
        w = self.weights
        group = np.minimum(words // self.size, self.classes)
        logs, back = np.empty(len(states)), np.empty_like(states)
        for at in range(0, len(states), 1024):  # so few fit in the processor's cache
            part = slice(at, at + 1024)
            shares, logs[part] = _softmax(states[part] @ w["class"] + w["class_bias"], group[part], learn is not None)
            if learn is not None:
                learn["class"] += states[part].T @ shares
                learn["class_bias"] += shares.sum(0)
                back[part] = shares @ w["class"].T
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(self.classes + 1))
        order = order[: ends[-1]]
        sorted_states, sorted_words = states[order], words[order] % self.size
        inner, inner_back = np.empty(len(order)), np.empty_like(sorted_states)
        for c in np.flatnonzero(np.diff(ends)):
            part = slice(ends[c], ends[c + 1])
            shares, inner[part] = _softmax(sorted_states[part] @ w["word"][c] + w["word_bias"][c], sorted_words[part], learn is not None)
            if learn is not None:
                learn["word"][c] += sorted_states[part].T @ shares
                learn["word_bias"][c] += shares.sum(0)
                inner_back[part] = shares @ w["word"][c].T
        logs[order] += inner
        if learn is not None:
            back[order] += inner_back
        return logs if learn is None else (logs, back)

    def fit(self, texts: list[np.ndarray], lanes: int = 64, window: int = 20, epochs: int = 2, rate: float = 0.01, moments: Moments | None = None) -> None:
        """Adam over windows of ``window`` words; the state runs on through them, gradients stop at their edges.

        The lanes together cover all words. With ``moments``, Adam goes on from an earlier call.
        """
        if not texts:
            return
        moments = moments or Moments.of(self.weights)
        target = np.concatenate(texts)
        read = np.concatenate([np.concatenate(([self.begin], t[:-1])) for t in texts])
        lanes = max(1, min(lanes, len(target) // window))
        steps = -(-len(target) // lanes)
        at = np.linspace(0, len(target) - steps, lanes).astype(np.int64) + np.arange(steps)[:, None]
        target, read = target[at], read[at]
        for _ in range(epochs):
            state = np.zeros((lanes, self.hidden), np.float32)
            for at in range(0, steps, window):
                grad = {k: np.zeros_like(v) for k, v in self.weights.items() if k != "input"}
                kept, states = [], []
                for words in read[at : at + window]:
                    state, memory = self.step(words, state * (words != self.begin)[:, None])
                    kept.append(memory)
                    states.append(state)
                _, back = self.log_probs(np.concatenate(states), target[at : at + window].ravel(), grad)
                seen, grad["input"] = self._backward(kept, back.reshape(len(kept), lanes, -1), grad)
                moments.steps += 1
                for k, g in grad.items():
                    rows = self._rows(seen).ravel() if k == "input" else slice(None)  # only words that were read have a gradient
                    g /= lanes
                    first, second = moments.first[k][rows], moments.second[k][rows]
                    first += 0.1 * (g - first)
                    g *= g
                    second += 0.01 * (g - second)
                    if k == "input":
                        moments.first[k][rows], moments.second[k][rows] = first, second
                    scale = np.sqrt(second / (1 - 0.99**moments.steps))
                    scale += 1e-6
                    self.weights[k][rows] -= rate / (1 - 0.9**moments.steps) * first / scale

    def _backward(self, kept: list[tuple], back: np.ndarray, grad: dict) -> tuple[np.ndarray, np.ndarray]:
        """Adds the state weights' gradient to ``grad``; returns the words read and their input weights' gradients."""
        weights = np.ascontiguousarray(self.weights["state"].transpose(0, 2, 1))
        words = np.stack([k[0] for k in kept])
        inputs = np.empty((3, *back.shape), np.float32)
        later, factor = np.zeros_like(back[0]), np.empty_like(back[0])
        # One word at a time, in place, so that everything stays in the processor's cache.
        for t in range(len(kept) - 1, -1, -1):
            _, before, keep, reset, new, inner = kept[t]
            d_keep, d_reset, d_new = inputs[:, t]
            later += back[t]
            np.subtract(1, keep, out=factor)
            factor *= later
            np.subtract(before, new, out=d_keep)
            d_keep *= keep
            d_keep *= factor
            np.multiply(new, new, out=d_new)
            np.subtract(1, d_new, out=d_new)
            d_new *= factor
            np.subtract(1, reset, out=d_reset)
            d_reset *= reset
            d_reset *= inner
            d_reset *= d_new
            later *= keep
            np.multiply(d_new, reset, out=factor)
            for gate, d_state in enumerate((d_keep, d_reset, factor)):
                grad["state"][gate] += before.T @ d_state
                later += d_state @ weights[gate]
            later *= (words[t] != self.begin)[:, None]
        return _sums_by_word(words.ravel(), inputs.reshape(3, -1, self.hidden))

    def score(self, words: np.ndarray, bounds: np.ndarray, held: int = 32_768) -> np.ndarray:
        """Natural log-probability of each text ``words[bounds[i]:bounds[i + 1]]``.

        All texts are read side by side, the longest first, so that those still running are
        always the first lanes.
        """
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = bounds[:-1][order], lengths[order]
        total = np.zeros(len(order))
        state = np.zeros((len(order), self.hidden), np.float32)
        states, places, waiting = [], [], 0
        running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        for t, lanes in enumerate(running.tolist()):
            at = starts[:lanes] + t
            state, _ = self.step(words[at - 1] if t else np.full(lanes, self.begin), state[:lanes])
            states.append(state)
            places.append(at)
            waiting += lanes
            if waiting >= held or t + 1 == len(running):
                lane = np.concatenate([np.arange(len(p)) for p in places])
                total += np.bincount(lane, self.log_probs(np.concatenate(states), words[np.concatenate(places)]), len(total))
                states, places, waiting = [], [], 0
        found = np.zeros(len(order))
        found[order] = total
        return found


def _sums_by_word(words: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words, and for each gate the sums of their rows."""
    order = np.argsort(words, kind="stable")
    found = words[order]
    starts = np.flatnonzero(np.diff(found, prepend=-1))
    # Two numbers are added at a time, as the parts of a complex one.
    sums = [np.add.reduceat(rows.take(order, 0).view(np.complex64), starts, axis=0).view(np.float32) for rows in gates]
    return found[starts], np.concatenate(sums)


def _softmax(logits: np.ndarray, target: np.ndarray, learn: bool) -> tuple[np.ndarray | None, np.ndarray]:
    """The gradient of the loss by the logits, if ``learn``, and the targets' log-probabilities."""
    rows = np.arange(len(target))
    np.clip(logits, -60, 60, out=logits)  # far beyond what the weights reach; keeps sums finite without each row's maximum
    chosen = logits[rows, target]
    np.exp(logits, out=logits)
    sums = logits @ np.ones(logits.shape[1], np.float32)
    logs = (chosen - np.log(sums)).astype(np.float64)
    if not learn:
        return None, logs
    logits *= (1 / sums)[:, None]
    logits[rows, target] -= 1
    return logits, logs


def _word_ids(vocabulary: Vocabulary, model: RecurrentModel, at: np.ndarray) -> np.ndarray:
    ids = np.append(np.minimum(vocabulary.ranks, model.rare), model.rare)
    return ids[at]


def score_documents(documents: DataFrame, training: DataFrame, known: int = 200_000) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words between ASCII white space, A-Z taken as a-z, and one end; a null
    text is empty and has the end alone. ``base_score`` is the log10-probability under the
    training counts with 0.5 added to each, ``score`` that of the recurrent model.
    ``known`` tokens travel with the tasks, 20 bytes each; rarer ones find their count by
    a join.
    """
    counts = token_counts(training).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    vocabulary = _frequent(counts, known, total, distinct)

    model = RecurrentModel(classes=class_count(distinct))
    train(model, training, vocabulary)
    # The rare class: every token that is not frequent, and one share for all unseen ones.
    frequent = vocabulary.ranks < model.rare
    rare_total = total - int(vocabulary.counts[frequent].sum()) + 0.5 * (distinct - int(frequent.sum()) + 1)
    all_total = total + 0.5 * (distinct + 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_log = np.append(np.log10(vocabulary.counts + 0.5) - np.log10(all_total), 0.0)
        rare_log = np.append(np.where(frequent, 0.0, np.log10(vocabulary.counts + 0.5) - np.log10(rare_total)), 0.0)
        for batch in batches:
            runs = list(_texts_as_tokens(batch.column(1)))
            hashes = np.concatenate([t for _, t, _ in runs])
            lengths = np.concatenate([np.diff(b) for _, _, b in runs])
            bounds = np.concatenate(([0], np.cumsum(lengths)))
            at = vocabulary.find(hashes)
            sums = partial(np.add.reduceat, indices=bounds[:-1])
            missing = np.flatnonzero(at < 0)
            rest = pa.ListArray.from_arrays(pa.array(np.searchsorted(missing, bounds), pa.int32()), pa.array(hashes[missing].view(np.int64)))
            score = model.score(_word_ids(vocabulary, model, at), bounds) / np.log(10) + sums(rare_log[at])
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(sums((at >= 0).astype(np.int64))), pa.array(sums(base_log[at])), pa.array(score), rest]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score", "rest"])

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = rows.mapInArrow(run, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, rest array<bigint>")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    count = F.coalesce("n", F.lit(0))
    rest = (
        scored.select("row", F.explode("rest").alias("token"))
        .join(counts, "token", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10(count + 0.5) - F.log10(F.lit(all_total))).alias("more_base"),
            F.sum(F.log10(count + 0.5) - F.log10(F.lit(rare_total))).alias("more_score"),
        )
    )
    zero = F.lit(0)
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"),
    )


def _frequent(counts: DataFrame, known: int, total: int, distinct: int) -> Vocabulary:
    """The most frequent tokens, ``known`` at most: all whose count reaches a level that few enough reach."""
    level = F.floor(20 * F.log("n"))
    least, held = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda r: -r["level"]):
        held += row["count"]
        if held > known:
            break
        least = row["level"]
    top = counts.where(level >= F.lit(least)).toArrow()
    tokens, n = top["token"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(tokens)
    tokens, n = tokens[order], n[order]
    ranks = np.empty(len(n), np.int64)
    ranks[np.argsort(-n, kind="stable")] = np.arange(len(n))
    return Vocabulary(tokens, n, ranks, total, distinct)


def class_count(distinct: int) -> int:
    """Classes for a corpus of ``distinct`` tokens: in proportion to the root, as is the cost of a token; 32 at least."""
    return max(32, math.isqrt(distinct) // 16)


def train(model: RecurrentModel, training: DataFrame, vocabulary: Vocabulary, rounds: int = 4, task_tokens: int = 4_000_000) -> int:
    """Fit the model's weights on all training texts, and return the number of tokens read.

    Every text belongs to one round by a hash of its id. There is one task for each
    ``task_tokens`` tokens, so the weights to average take a fixed share of the input's size.
    """
    tasks = -(-vocabulary.total // task_tokens) or 1
    window, piece = 20, 1 << 16
    # A hundred steps for each task and round, with few lanes if there is little text.
    lanes = int(np.clip(vocabulary.total // (tasks * rounds * window * 100), 8, 512))
    names = list(model.weights)

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments, waiting, held, read = Moments.of(model.weights), [], 0, 0
        for batch in batches:
            for _, tokens, bounds in _texts_as_tokens(batch.column(0)):
                ids = _word_ids(vocabulary, model, vocabulary.find(tokens))
                waiting += np.split(ids, bounds[1:-1])
                held += len(ids)
                if held >= 500_000:
                    model.fit(waiting, lanes, window, 1, moments=moments)
                    waiting, held, read = [], 0, read + held
        model.fit(waiting, lanes, window, 1, moments=moments)
        if read := read + held:
            flat = np.concatenate([model.weights[k].ravel() for k in names])
            for i in range(0, len(flat), piece):
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([read]), pa.array([flat[i : i + piece].tobytes()], pa.binary())], ["place", "n", "weights"])

    def average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for place, n, weights in zip(*(c.to_pylist() for c in batch.columns)):
                before, total = sums.get(place, (0, 0.0))
                sums[place] = before + n, total + n * np.frombuffer(weights, np.float32).astype(np.float64)
        for place, (n, total) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([place]), pa.array([n]), pa.array([(total / n).astype(np.float32).tobytes()], pa.binary())], ["place", "n", "weights"])

    kind, seen = "place bigint, n bigint, weights binary", 0
    for i in range(rounds):
        texts = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == i).select(F.col("text").cast("string").alias("text"))
        fitted = texts.coalesce(tasks).mapInArrow(fit, kind).repartition("place").mapInArrow(average, kind).toArrow().sort_by("place")
        if fitted.num_rows:
            seen += fitted["n"][0].as_py()
            flat = np.frombuffer(b"".join(fitted["weights"].to_pylist()), np.float32)
            ends = np.cumsum([model.weights[k].size for k in names])
            model.weights = {k: x.reshape(model.weights[k].shape).copy() for k, x in zip(names, np.split(flat, ends[:-1]))}
    return seen
