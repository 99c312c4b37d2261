"""Languages of a text as a mixture, for documents that switch between languages.

Each language is a distribution over hashed three-byte sequences, counted over all documents known to be
in it. A document is cut into segments of a few words. Expectation-maximisation finds the proportions of
languages under which its segments are likeliest, starting with all languages; then the least one is
left out for as long as the likelihood, less a penalty for each language, doesn't fall. The prediction
is the language with the largest proportion, and that proportion is its score."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.byte_text import LOWER, WHITE, pieces, runs
from corvid.llm.common import row_hash_split
from corvid.session import read_table

GRAMS = 1 << 16
SEGMENT_WORDS = 4
ROUNDS = 8              # of expectation-maximisation for each set of languages
PENALTY = 1.0           # times half the logarithm of the number of segments, for each language
UNKNOWN = "und"

LETTER = np.zeros(256, bool)
LETTER[0x61:0x7B] = LETTER[0x80:] = True


def _grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of letters' bytes, and the hashed sequence around each: the byte with its neighbours,
    in lower case, where anything but a letter counts as a space."""
    low = LOWER[data]
    if len(low) > 1:        # Latin letters with accents: their capitals lie 32 below
        low[1:] += ((low[:-1] == 0xC3) & (low[1:] >= 0x80) & (low[1:] <= 0x9E)).astype(np.uint8) * np.uint8(32)
    letter = LETTER[low]
    low = np.where(letter, low, 0x20).astype(np.uint32)
    before, after = np.roll(low, 1), np.roll(low, -1)
    edges = starts[:-1][starts[:-1] < len(low)]
    before[edges] = 0x20
    after[edges - 1] = 0x20
    at = np.flatnonzero(letter)
    gram = (before[at] * np.uint32(0x9E3779B1)) ^ (low[at] * np.uint32(0x85EBCA77)) ^ (after[at] * np.uint32(0xC2B2AE3D))
    return at, (gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch["lang"].to_pylist(), object)
        for rows, data, starts in pieces(batch["text"]):
            at, gram = _grams(data, starts)
            row = np.searchsorted(starts, at, "right") - 1
            own = languages[rows]
            for language in set(own):
                mine = (own == language)[row]
                counts.setdefault(language, np.zeros(GRAMS, np.int64))[:] += np.bincount(gram[mine], minlength=GRAMS)
    for language, n in counts.items():
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(seen), pa.string()),
                                          "gram": pa.array(seen, pa.int32()), "n": pa.array(n[seen], pa.int64())})


class Languages:
    """The learned languages in order of name, and the log-probability of every sequence in each."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        smoothed = counts + 0.5
        # Each letter takes part in three sequences, so a sequence counts for a third of its evidence.
        self.logs = np.ascontiguousarray((np.log(smoothed / smoothed.sum(1, keepdims=True)) / 3).T.astype(np.float32))


def learn_languages(docs: DataFrame) -> Languages:
    """Count the sequences of all rows of ``docs`` (text, lang) with neither null. What reaches the caller is
    one fixed-size table per language."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    rows = (known.mapInArrow(_counted, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages, gram, n = rows["lang"].to_pylist(), rows["gram"].to_numpy(), rows["n"].to_numpy()
    names = sorted(set(languages))
    counts = np.zeros((len(names), GRAMS))
    counts[[names.index(x) for x in languages] if names else [], gram] = n
    return Languages(names, counts)


def mixture(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Proportions per document (rows) and language (columns), zero for languages left out.

    ``likelihood``: log-likelihood of every segment in every language; ``first``: where each document's
    segments start. No document may be without segments."""
    count = np.diff(np.append(first, len(likelihood)))
    document = np.repeat(np.arange(len(first)), count)
    shifted = np.exp((likelihood - likelihood.max(1, keepdims=True)).astype(np.float64)) + 1e-30

    def fit(chosen: np.ndarray, weights: np.ndarray, share: np.ndarray, first: np.ndarray, document: np.ndarray, n: np.ndarray):
        for _ in range(ROUNDS):
            part = share * weights[document]
            part /= part.sum(1, keepdims=True)
            weights = np.where(chosen, np.maximum(np.add.reduceat(part, first) / n[:, None], 1e-12), 0.0)
        return weights, np.add.reduceat(np.log((share * weights[document]).sum(1)), first)

    n_languages = likelihood.shape[1]
    chosen = np.ones((len(first), n_languages), bool)
    weights, fitness = fit(chosen, np.full(chosen.shape, 1 / n_languages), shifted, first, document, count)
    penalty = PENALTY * 0.5 * np.log(count + 1.0)
    open_rows = np.arange(len(first))
    share = shifted
    for _ in range(n_languages - 1):
        less = chosen[open_rows].copy()
        least = np.where(less, weights[open_rows], np.inf).argmin(1)
        less[np.arange(len(open_rows)), least] = False
        n = count[open_rows]
        begin = np.concatenate(([0], np.cumsum(n)[:-1]))
        start = np.where(less, weights[open_rows] + 1e-6, 0.0)
        tried, fits = fit(less, start / start.sum(1, keepdims=True), share, begin, np.repeat(np.arange(len(open_rows)), n), n)
        better = fits >= fitness[open_rows] - penalty[open_rows]
        changed = open_rows[better]
        chosen[changed], weights[changed], fitness[changed] = less[better], tried[better], fits[better]
        open_rows, share = changed, share[np.repeat(better, n)]
        if not len(open_rows):
            break
    return weights


def predict(texts: pa.Array, languages: Languages) -> tuple[list[str], np.ndarray]:
    """The main language of each text and its proportion; UNKNOWN and 0 for a text without a letter."""
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    for rows, data, starts in pieces(texts):
        at, gram = _grams(data, starts)
        if not len(at) or not languages.names:
            continue
        word, _ = runs(~WHITE[data], starts)
        of_text = np.searchsorted(word, starts)                     # the first word of each text
        of_letter = np.searchsorted(word, at, "right") - 1
        text = np.searchsorted(starts, at, "right") - 1
        segment = text * (len(word) + 1) + (of_letter - of_text[text]) // SEGMENT_WORDS
        new = np.flatnonzero(np.diff(segment, prepend=-1))
        likelihood = np.add.reduceat(languages.logs[gram], new)
        has, first = np.unique(text[new], return_index=True)
        plain = np.add.reduceat(LETTER[data[at]] & (data[at] < 0x80) | (data[at] < 0x5B), new[first]) > 0
        weights = mixture(likelihood, first)
        best = weights.argmax(1)
        for i, row in enumerate(has):
            if plain[i] or any(map(str.isalpha, texts[rows.start + int(row)].as_py())):
                names[rows.start + row], scores[rows.start + row] = languages.names[best[i]], min(1.0, weights[i, best[i]])
    return names.tolist(), scores


def identify_languages(docs: DataFrame, languages: Languages) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, lang_pred and score."""
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(batch["text"], languages)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predicted, f"doc_id {key}, lang_pred string, score double")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document. A quarter of the documents, by a hash of the id, is held out
    from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(row_hash_split("doc_id", 4) == 2, F.lit(False))
    languages = learn_languages(docs.where(~held_out))
    return identify_languages(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
