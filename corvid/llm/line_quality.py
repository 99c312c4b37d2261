"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features are shares of character kinds and repetitions, also those of the
lines before and after it, and the chain favours neighbours of the same kind. The field is fitted to
documents with a known quality, whose lines take the document's label. Forward-backward gives each line's
probability of being good; their mean, weighted by line length, becomes the document's score on a
logistic curve that has its middle where the fewest of these documents are misjudged."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.byte_text import LOWER, WHITE, hashes, pieces, release_memory, runs
from corvid.llm.common import row_hash_split
from corvid.session import read_table

SAMPLE = 4000       # documents the field is fitted to, at most; taken by a hash of the id
LINES = 400_000     # lines of these documents, at most
CHAIN = 64          # lines of one chain in fitting; longer documents count as several chains
STEPS = 200
RATE = 0.05
DECAY = 1e-4

_kinds = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "mark": b".,;:!?'\"()-", "symbol": b"#*$%&|<>@^_=+{}[]\\/~`"}
KINDS = []
for _chars in _kinds.values():
    KINDS.append(np.zeros(256, bool))
    KINDS[-1][list(_chars)] = True
OWN = 2 * len(KINDS) + 7
FEATURES = 3 * OWN + 1


def line_features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of the texts, each line's length in bytes, and the first line of each text.
    Every text has a line, an empty text an empty one."""
    breaks = np.flatnonzero(data == 0x0A)
    begin = np.sort(np.concatenate((starts[:-1], breaks + 1)), kind="stable")
    end = np.sort(np.concatenate((starts[1:], breaks)), kind="stable")
    first = np.searchsorted(breaks, starts[:-1]) + np.arange(len(starts) - 1)
    size = end - begin
    per = lambda flags: (lambda sums: sums[end] - sums[begin])(np.concatenate(([0], np.cumsum(flags, dtype=np.int64))))
    word, word_end = runs(~WHITE[data], starts)
    at = np.searchsorted(word, begin), np.searchsorted(word, end)
    n_words = at[1] - at[0]
    hashed = hashes(LOWER[data], word, word_end)
    same = np.zeros(len(word) + 1, np.int64)
    same[2:] = np.cumsum(hashed[1:] == hashed[:-1]) if len(word) else 0
    repeated = np.where(n_words > 1, same[at[1]] - same[np.minimum(at[0] + 1, len(word))], 0)
    whole = hashes(data, begin, end)
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(begin))))
    order = np.lexsort((whole, text))
    twin = np.zeros(len(begin), bool)
    equal = (whole[order][1:] == whole[order][:-1]) & (text[order][1:] == text[order][:-1]) & (size[order][1:] > 0)
    twin[order[1:][equal]] = True
    shares = [per(kind[data]) / np.maximum(size, 1) for kind in KINDS]
    own = np.stack([*shares, *[np.sqrt(s) for s in shares], repeated / np.maximum(n_words, 1), twin,
                    np.log1p(size) / 8, np.minimum(size / np.maximum(n_words, 1) / 10, 3), n_words < 4,
                    per(data >= 0x80) / np.maximum(size, 1), size == 0], 1).astype(np.float32)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = 0
    after[np.append(first[1:], len(own)) - 1] = 0
    return np.concatenate((own, before, after, np.ones((len(own), 1), np.float32)), 1), size, first


def marginals(good: np.ndarray, link: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: each line's probability of being good, and the expected
    number of each pair of neighbours. ``good``: score of the good state, the bad one's being 0;
    ``link``: score of neighbours (bad or good, then bad or good)."""
    n = np.diff(np.append(first, len(good)))
    order = np.argsort(-n, kind="stable")
    begin, n = first[order], n[order]
    emit = np.exp(np.stack([np.minimum(0, -good), np.minimum(0, good)], 1))    # scaled so that the larger is 1
    move = np.exp(link - link.max())
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    longest = int(n[0]) if len(n) else 0
    live = np.searchsorted(-n, -np.arange(longest), "left")                    # chains longer than t
    for t in range(longest):
        at = begin[:live[t]] + t
        now = emit[at] if t == 0 else emit[at] * (forward[at - 1] @ move)
        forward[at] = now / now.sum(1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = begin[:live[t]] + t
        now = (backward[at] * emit[at]) @ move.T
        backward[at - 1] = now / now.sum(1, keepdims=True)
    state = forward * backward
    state /= state.sum(1, keepdims=True)
    inner = np.ones(len(good), bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    pair = forward[at - 1][:, :, None] * move * (emit[at] * backward[at])[:, None, :]
    return state[:, 1], (pair / pair.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class LineQuality:
    weights: np.ndarray
    link: np.ndarray
    slope: float = 8.0
    middle: float = 0.5

    def document_means(self, features: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        good, _ = marginals(features @ self.weights, self.link, first)
        return np.add.reduceat(good * (size + 1), first) / np.add.reduceat(size + 1, first)

    def score(self, means: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (means - self.middle), -500, 500)))


def fit(features: np.ndarray, size: np.ndarray, first: np.ndarray, label: np.ndarray) -> LineQuality:
    """Fit the field by gradient steps on the likelihood (Adam), documents of both labels counting the same
    in total, then the middle of the curve from mean marginals to scores. ``label``: of each text, 0 or 1."""
    model = LineQuality(np.zeros(FEATURES), np.zeros((2, 2)))
    if len(set(label.tolist())) < 2:        # nothing to tell apart: every score is the known label's side
        model.middle = 1.5 if len(label) and not label[0] else -0.5
        return model
    n = np.diff(np.append(first, len(features)))
    place = np.arange(len(features)) - np.repeat(first, n)
    chains = np.flatnonzero(place % CHAIN == 0)
    truth = np.repeat(label, n).astype(float)
    weight = np.repeat(np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum()) / n, n)
    inner = np.setdiff1d(np.arange(len(features)), chains)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[inner - 1].astype(int), truth[inner].astype(int)), 1.0)
    mean, square = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for step in range(1, STEPS + 1):
        good, pairs = marginals(features @ model.weights, model.link, chains)
        slope = np.concatenate((((truth - good) * weight) @ features - DECAY * model.weights,
                                ((seen - pairs) / max(len(inner), 1)).ravel() - DECAY * model.link.ravel()))
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        change = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        model.weights = model.weights + change[:FEATURES]
        model.link = model.link + change[FEATURES:].reshape(2, 2)
    means = model.document_means(features, size, first)
    cuts = np.unique(np.round(means, 3))
    cuts = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts
    wrong = [np.mean((means < c) != (label == 0)) for c in cuts]
    best = np.flatnonzero(np.isclose(wrong, min(wrong)))
    model.middle = float(cuts[best].mean())
    return model


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, starts in pieces(batch["text"]):
            features, size, first = line_features(data, starts)
            ends = np.append(first[1:], len(size))
            yield pa.RecordBatch.from_pydict({
                "good": batch["good"][rows].cast(pa.int32()),
                "features": pa.array([features[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                "size": pa.array([size[a:b].astype(np.int64).tobytes() for a, b in zip(first, ends)], pa.binary())})


def choose_labelled(docs: DataFrame, labels: DataFrame, sample: int, lines: int) -> DataFrame:
    """doc_id and label (``good``) of the documents to fit to: of those that ``labels`` names without contradiction, up to
    ``sample`` ids with the smallest hashes, and of these the first whose texts have up to ``lines`` lines together. A text that
    would pass that number is left out, and the next ones still count."""
    chosen = (labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("most"))
              .where("good = most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", "good"))
    breaks = F.length("text") - F.length(F.translate("text", "\n", ""))
    sizes = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "good")
             .agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1).alias("lines")).orderBy(F.xxhash64("doc_id"), "doc_id"))
    kept, total = [], 0
    for row in sizes.collect():         # a row per chosen id
        if total + row["lines"] <= lines:
            total += row["lines"]
            kept.append((row["doc_id"], row["good"]))
    return docs.sparkSession.createDataFrame(kept, chosen.schema)


def learn_line_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, lines: int = LINES) -> LineQuality:
    """Fit to the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1) names, up to ``sample`` ids and
    ``lines`` lines of them (see ``choose_labelled``). Only these lines' features are gathered."""
    chosen = choose_labelled(docs, labels, sample, lines)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good")
            .mapInArrow(_measured, "good int, features binary, size binary").toArrow())
    features = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["features"].to_pylist()]
    size = [np.frombuffer(x, np.int64) for x in rows["size"].to_pylist()]
    first = np.cumsum([0, *map(len, size)])[:-1]
    none = np.zeros((0, FEATURES), np.float32)
    return fit(np.concatenate([none, *features]), np.concatenate([np.zeros(0, np.int64), *size]), first,
               rows["good"].to_numpy().astype(int))


def score_documents(docs: DataFrame, model: LineQuality, into: str = "quality_score") -> DataFrame:
    """``docs`` (text and any others) with a score from 0 to 1 in the column ``into``; null texts count as empty."""
    def scores(texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for _, data, starts in pieces(texts):
            features, size, first = line_features(data, starts)
            out.append(model.score(model.document_means(features, size, first)))
        return np.concatenate(out)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        found = pa.array(scores(texts), pa.float64())
        release_memory()
        return found

    return docs.withColumn(into, scored("text"))


def score_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document. A third of the documents, by a hash of the id, is held out from
    learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(row_hash_split("doc_id", 3) == 1, F.lit(False))
    model = learn_line_quality(docs, labels.where(~held_out))
    return score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
