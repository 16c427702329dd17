"""Toxicity scores from a small bidirectional gated recurrent network with attention pooling.

The network reads overlapping windows of words.  Each word enters with word inputs (how strongly the word itself is tied to
toxic documents) and character inputs (the same for its character runs, so unseen compounds of a known insult are
recognised).  A document scores as its most toxic window.  Everything is trained in numpy on a bounded sample of
labelled documents; the cut is set on all labelled ones, and the scoring runs over every window of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.hashing import RollingHash, Texts, texts_of
from termweave.llm.tables import read_documents, whole_text
from termweave.session import materialize

#: Words in a window, and words from one window's start to the next one's.
WINDOW, STRIDE = 32, 16
#: Bytes in a character run, the white space before a word included.
RUN = 6
#: Hash buckets of the evidence tables.
BUCKETS = 1 << 18
HIDDEN = 6
INPUTS = 4
#: The model is fitted on at most so many labelled documents and bytes; longer documents than TRAINING_BYTES only fill up what is left.
TRAINING_DOCUMENTS = 4000
TRAINING_BYTES = 20_000
TRAINING_TOTAL = 20_000_000
#: Scores from here on count as toxic.
CUT = 0.7
ROUNDS, STEPS, BATCH, RATE = 8, 30, 256, 0.02


def word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and of all character runs, each run's word, and each text's first word."""
    starts, ends, first = texts.words()
    hashes = RollingHash(texts.data)
    mask = np.uint64(BUCKETS - 1)
    words = (hashes.runs(starts, ends) & mask).astype(np.int32)
    # a word's runs take in the white space before it, unless the word opens its text
    front = starts - ~np.isin(starts, texts.offsets)
    counts = np.maximum(0, ends - front + 1 - RUN)
    owner = np.repeat(np.arange(len(starts)), counts)
    begin = front[owner] + np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    return words, (hashes.runs(begin, begin + RUN) & mask).astype(np.int32), owner, first


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log odds of toxic against clean documents in standard errors, drawn to 0 where there are few documents."""
    prior = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    a, b = toxic + prior, clean + 1 - prior
    return ((np.log(a / (n_toxic + 0.5)) - np.log(b / (n_clean + 0.5))) / np.sqrt(1 / a + 1 / b) / 2).astype(np.float32)


def inputs(word: np.ndarray, run: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One input row per word, and a last row of zeros for places beyond a text's end."""
    out = np.zeros((len(word) + 1, INPUTS), dtype=np.float32)
    out[:-1, 0], out[:-1, 3] = word, 1
    if len(owner):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(np.append(first, len(owner)))
        out[owner[first], 1] = np.maximum.reduceat(run, first)
        out[owner[first], 2] = np.add.reduceat(run, first) / sizes
    return out


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all overlapping windows (-1 beyond a text's end), and each text's first window."""
    n = np.diff(first)
    counts = np.maximum(0, -(-(n - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(n)), counts)
    bounds = np.append(0, np.cumsum(counts))
    start = first[text] + STRIDE * (np.arange(len(text)) - bounds[text])
    places = start[:, None] + np.arange(WINDOW)
    return np.where(places < first[text + 1][:, None], places, -1).astype(np.int32), bounds


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Network:
    """Weights of both directions side by side: input, recurrent and bias per gate; attention; output."""

    w: np.ndarray
    u: np.ndarray
    b: np.ndarray
    v: np.ndarray
    o: np.ndarray

    @staticmethod
    def new(seed: int = 5) -> Network:
        r = np.random.default_rng(seed)
        make = lambda *shape, scale: (r.standard_normal(shape) * scale).astype(np.float32)
        return Network(
            make(2, INPUTS, 3 * HIDDEN, scale=0.4), make(2, HIDDEN, 3 * HIDDEN, scale=0.3), np.zeros((2, 1, 3 * HIDDEN), np.float32),
            make(2 * HIDDEN, scale=0.3), np.append(make(2 * HIDDEN, scale=0.3), np.float32(0)),
        )

    def forward(self, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Logits of windows ``x`` (places, windows, inputs)."""
        n, h = HIDDEN, np.zeros((2, x.shape[1], HIDDEN), dtype=np.float32)
        states = np.empty((len(x), x.shape[1], 2 * n), dtype=np.float32)
        for t in range(len(x)):
            given = np.stack([x[t], x[-1 - t]]) @ self.w + self.b
            back = h @ self.u
            gates = sigmoid(given[..., : 2 * n] + back[..., : 2 * n])
            z, r = gates[..., :n], gates[..., n:]
            new = np.tanh(given[..., 2 * n :] + r * back[..., 2 * n :])
            if trace is not None:
                trace.append((h, z, r, new, back[..., 2 * n :]))
            h = new + z * (h - new)
            states[t, :, :n], states[-1 - t, :, n:] = h[0], h[1]
        weight = np.exp(states @ self.v)
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if trace is not None:
            trace.append((states, weight, pooled))
        return pooled @ self.o[:-1] + self.o[-1]

    def gradients(self, x: np.ndarray, label: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted log loss, in the order of the fields."""
        trace: list = []
        logit = self.forward(x, trace)
        states, weight, pooled = trace.pop()
        d = ((sigmoid(logit) - label) * importance / importance.sum()).astype(np.float32)
        go = np.append(d @ pooled, d.sum()).astype(np.float32)
        dp = d[:, None] * self.o[:-1]
        ds = weight * (np.einsum("tnh,nh->tn", states, dp) - np.einsum("nh,nh->n", pooled, dp))
        gv = np.einsum("tn,tnh->h", ds, states)
        dstates = weight[..., None] * dp + ds[..., None] * self.v
        gw, gu, gb, n = np.zeros_like(self.w), np.zeros_like(self.u), np.zeros_like(self.b), HIDDEN
        dh = np.zeros((2, x.shape[1], n), dtype=np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, z, r, new, back = trace[t]
            dh = dh + np.stack([dstates[t, :, :n], dstates[-1 - t, :, n:]])
            dn = dh * (1 - z) * (1 - new * new)
            dg = np.concatenate([dh * (h - new) * z * (1 - z), dn * back * r * (1 - r), dn], axis=2)
            gw += np.swapaxes(np.stack([x[t], x[-1 - t]]), 1, 2) @ dg
            gb += dg.sum(axis=1, keepdims=True)
            dg[..., 2 * n :] *= r
            gu += np.swapaxes(h, 1, 2) @ dg
            dh = dh * z + dg @ np.swapaxes(self.u, 1, 2)
        return [gw, gu, gb, gv, go]


@dataclass
class ToxicityModel:
    """Evidence tables, the network, and the shift that puts the best cut at ``CUT``; logits and labels of the texts learned from."""

    words: np.ndarray
    runs: np.ndarray
    network: Network
    shift: float
    learned: tuple[np.ndarray, np.ndarray]

    def score(self, column: pa.Array) -> np.ndarray:
        """One score per text of a column."""
        found = []
        for texts in texts_of(column, lower=True):
            words, runs, owner, first = word_keys(texts)
            rows = inputs(self.words[words], self.runs[runs], owner)
            places, bounds = windows(first)
            logits = [self.network.forward(rows[places[i : i + 2048].T]) for i in range(0, len(places), 2048)]
            found.append(np.maximum.reduceat(np.concatenate(logits), bounds[:-1]))
        logit = np.concatenate(found) if found else np.zeros(0)
        return sigmoid(np.clip(logit.astype(np.float64) + self.shift, -30, 30))


def best_cut(logit: np.ndarray, toxic: np.ndarray, count: np.ndarray) -> float:
    """The cut with the best F1 where ``count`` documents have each logit, ``toxic`` of them toxic."""
    order = np.argsort(-logit)
    hits, n = np.cumsum(toxic[order]), np.cumsum(count[order])
    place = int(np.argmax(2 * hits / (n + hits[-1])))
    return float(logit[order[place]] + logit[order[min(place + 1, len(order) - 1)]]) / 2


def fit(texts: list[str], labels: list[int]) -> ToxicityModel | None:
    """Train on whole texts with labels 0 and 1; None if one of the labels is missing."""
    label = np.array(labels, dtype=np.float32)
    n_toxic, n_clean = int(label.sum()), int(len(label) - label.sum())
    if not n_toxic or not n_clean:
        return None
    # one text at a time, also where empty ones are neighbours; twice, instead of keeping them all
    keys = lambda: (word_keys(t) for text in texts for t in texts_of(pa.array([text], pa.string()), lower=True))
    counts = np.zeros((2, 2, BUCKETS), dtype=np.float32)
    for (words, runs, _, _), y in zip(keys(), labels):
        counts[0, y, np.unique(words)] += 1
        counts[1, y, np.unique(runs)] += 1
    rows, firsts = [], [0]
    for (words, runs, owner, first), y in zip(keys(), labels):
        # a training document's own words would speak for its label: leave it out of the counts
        own = [[c[1 - i][k] - (y == 1 - i) for i in (0, 1)] for c, k in ((counts[0], words), (counts[1], runs))]
        left = (n_toxic - (y == 1), n_clean - (y == 0))
        rows.append(inputs(evidence(*own[0], *left), evidence(*own[1], *left), owner)[:-1])
        firsts.append(firsts[-1] + int(first[-1]))
    table = np.concatenate([*rows, np.zeros((1, INPUTS), np.float32)])
    places, bounds = windows(np.array(firsts))
    network, rng = Network.new(), np.random.default_rng(11)
    fields = [network.w, network.u, network.b, network.v, network.o]
    mean, square, step = [np.zeros_like(f) for f in fields], [np.zeros_like(f) for f in fields], 0
    importance = np.where(label == 1, n_clean / n_toxic, 1.0) ** 0.5
    best = np.array([a + int(np.argmax(np.maximum(table[places[a:b], 0], table[places[a:b], 1]).max(axis=1))) for a, b in zip(bounds, bounds[1:])])
    for turn in range(ROUNDS + 1):
        if turn:
            scores = np.concatenate([network.forward(table[places[i : i + 4096].T]) for i in range(0, len(places), 4096)])
            top = np.maximum.reduceat(scores, bounds[:-1])
            best = np.array([a + int(np.argmax(scores[a:b])) for a, b in zip(bounds, bounds[1:])])
        if turn == ROUNDS:
            break
        for _ in range(STEPS):
            step += 1
            some = rng.integers(0, len(label), BATCH)
            for f, m, s, g in zip(fields, mean, square, network.gradients(table[places[best[some]].T], label[some], importance[some])):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                f -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    edge = best_cut(top, label, np.ones(len(label)))
    words, runs = (evidence(c[1], c[0], n_toxic, n_clean) for c in counts)
    return ToxicityModel(words, runs, network, float(np.log(CUT / (1 - CUT))) - edge, (top, label))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether labels of this document are kept for testing: a third of the documents, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on labelled documents that aren't held out: up to ``TRAINING_DOCUMENTS``, and ``TRAINING_TOTAL`` bytes together.

    They are chosen by a hash of the id; those above ``TRAINING_BYTES`` come after all others, the shortest first.

    The cut is then set on all labelled documents that aren't held out, whole and of any length.
    """
    labelled = (
        labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sizes = docs.select("doc_id", F.octet_length(whole_text()).alias("bytes")).join(labelled, "doc_id").groupBy("doc_id", "toxic").agg(F.sum("bytes").alias("bytes"))
    turn = [F.greatest("bytes", F.lit(TRAINING_BYTES)), F.xxhash64("doc_id"), F.col("doc_id")]
    # the running total covers TRAINING_DOCUMENTS rows at most
    first = sizes.orderBy(*turn).limit(TRAINING_DOCUMENTS).withColumn("total", F.sum("bytes").over(Window.orderBy(*turn)))
    chosen = materialize(first.where(F.col("total") <= TRAINING_TOTAL).select("doc_id", "toxic"))
    rows = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )
    model = fit(rows["text"].to_pylist(), rows["toxic"].to_pylist())
    if model is None:
        return None
    # scored before the join, so that scores are shuffled and not texts
    others = docs.select("doc_id", toxicity(model).alias("score")).join(labelled, "doc_id").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
    logit = F.log(F.col("score") / (1 - F.col("score"))) - model.shift
    steps = (
        others.groupBy(F.round(logit * 50).alias("step"))
        .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()
    )
    # the texts learned from have logits without their own words' evidence, so they count as they scored in training
    top, label = model.learned
    edge = best_cut(
        np.append(top, [r["step"] / 50 for r in steps]), np.append(label, [r["toxic"] for r in steps]), np.append(np.ones(len(top)), [r["n"] for r in steps])
    )
    model.shift = float(np.log(CUT / (1 - CUT))) - edge
    return model


def toxicity(model: ToxicityModel | None, text: str = "text") -> Column:
    """Score column between 0 and 1; without a model (no labels of both kinds) every text scores 0."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column), pa.float64())

    return score(F.col(text))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels`` (doc_id, toxic) and score the whole text of every row of ``docs``.

    Reads ``doc_id`` and ``text``, ignores other columns, and returns per row: doc_id, held_out, score and predicted (1 from
    ``CUT`` on).  Null and empty texts score like a window without words.  Repeated rows get equal scores.
    """
    scored = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), toxicity(train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= CUT, 1).otherwise(0))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the ``labels`` table."""
    return score_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: documents that score as toxic go."""
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity(model) < CUT)
