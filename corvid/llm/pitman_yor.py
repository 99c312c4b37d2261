"""Probabilities of texts from a hierarchical Pitman-Yor language model.

Every word is a restaurant, whose customers are the words that followed it. Customers who eat the same share
tables, and each table sends one customer to the restaurant that all words share, which serves any word. A
word's probability after another mixes what customers there eat, less a discount per table, with its
probability in the shared restaurant.

Seats are drawn by Gibbs sampling. In a sweep, all customers of a dish leave and are seated again given how
many tables their restaurant had and how likely the dish was in the shared one after the sweep before. As
that is all a dish needs to know, sweeps run on all dishes at once. Probabilities are averaged over sweeps.

Texts lie in chunks of words numbered by frequency. What chunks have to know of each other, they ask by
hash: the same words or pairs of words of all chunks meet in one task, once for each chunk that has them,
and the totals return to the chunks. Draws depend on the hash alone, so every chunk that has a pair seats
it alike, and one of them counts it."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.byte_text import LOWER, WHITE, hashes, mixed, pieces, release_memory, releasing, runs
from corvid.llm.common import keep, keep_bucketed, row_hash_split
from corvid.llm.exchange import ASKED, TOLD, answered, asked, grown, part_bits, shrunk, told as told_by
from corvid.session import read_table

SWEEPS = 3
KEPT = 2                    # last sweeps, whose probabilities are averaged
STRENGTH = 1.0              # of what the shared restaurant and, below it, equal chances add
CHUNK_TOKENS = 1 << 21      # a longer text is a chunk of its own
EXACT = 12                  # customers of a dish whose number of tables is drawn in one go
END = np.uint64(0x656E64)   # closes a text, and stands before its first word


def chance(seed: np.ndarray, draw: int) -> np.ndarray:
    """A number from 0 to 1 for each seed and draw."""
    return (mixed(seed + np.uint64(draw * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)) * 2.0**-53


def tables_for(customers: np.ndarray, weight: np.ndarray, discount: float, seed: np.ndarray) -> np.ndarray:
    """How many tables the customers of each dish take, if a new table weighs ``weight`` and a taken one the
    number of customers there less the discount.

    For up to EXACT customers, each number of tables has the weight of all ways to fill them. Further ones take
    their seats one after another, and in steps of a sixteenth once there are many."""
    order = np.argsort(-customers, kind="stable")
    customers, weight, seed, ways = customers[order], weight[order], seed[order], np.ones(1)
    falling = -customers
    tables = np.minimum(customers, 1)
    with_more = lambda n: int(np.searchsorted(falling, -n, "left"))     # dishes with more than n customers come first
    for n in range(2, EXACT + 1):
        t = np.arange(1, n + 1)
        ways = np.append(0, ways) + np.append((n - 1 - discount * t[:-1]) * ways, 0)
        of = slice(with_more(n) if n < EXACT else 0, with_more(n - 1))
        upto = np.cumsum(ways[:, None] * np.multiply.accumulate(np.broadcast_to(weight[of], (n, len(weight[of])))), 0)
        tables[of] = 1 + (upto[:-1] < chance(seed[of], 1) * upto[-1]).sum(0)
    seated, draw = EXACT, 1
    while left := with_more(seated):
        draw += 1
        step = max(1, seated >> 4)
        new = weight[:left] / (weight[:left] + seated - discount * tables[:left])
        tables[:left] += np.floor(np.minimum(customers[:left] - seated, step) * new + chance(seed[:left], draw)).astype(np.int64)
        seated += step
    out = np.empty_like(tables)
    out[order] = tables
    return out


# --- chunks ---------------------------------------------------------------------------------------

def _chunk(rows: list[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row: documents, whether they teach, their numbers of tokens, the chunk's words by frequency, and all
    tokens as places among them."""
    ids, learn = (pa.concat_arrays([r[i] for r in rows]) for i in (0, 1))
    words, place, count = np.unique(np.concatenate([r[3] for r in rows]), return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank = np.empty(len(words), np.uint32)
    rank[order] = np.arange(len(words))
    one = lambda value, kind: pa.array([value], kind)
    return pa.RecordBatch.from_arrays(
        [one(uuid.uuid4().hex, pa.string()), one(ids.to_pylist(), pa.list_(ids.type)), one(learn.to_pylist(), pa.list_(pa.bool_())),
         one(np.concatenate([r[2] for r in rows]).tolist(), pa.list_(pa.int64())), one(words[order].tobytes(), pa.binary()),
         one(shrunk(rank[place]), pa.binary()), one(len(place), pa.int64())], ["chunk", "ids", "learn", "lengths", "words", "tokens", "n_tokens"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for part, data, starts in pieces(batch["text"]):
            word, end = runs(~WHITE[data], starts)
            n = np.bincount(np.searchsorted(starts, word, "right") - 1, minlength=len(starts) - 1) if len(word) else np.zeros(len(starts) - 1, np.int64)
            if rows and size + len(word) > CHUNK_TOKENS:
                yield _chunk(rows)
                rows, size = [], 0
            rows.append((batch["id"][part], batch["learn"][part], n + 1, np.insert(hashes(LOWER[data], word, end), np.cumsum(n), END)))
            size += len(word) + len(n)
    if rows:
        yield _chunk(rows)
    release_memory()


@dataclass
class Chunk:
    """The different pairs of neighbours of a chunk. ``first`` and ``second`` are places in ``words``, ``of`` is each
    token's pair, ``taught`` how often the pair occurs in texts that teach."""
    words: np.ndarray
    first: np.ndarray
    second: np.ndarray
    of: np.ndarray
    hash: np.ndarray
    taught: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Chunk:
        words, tokens = np.frombuffer(row["words"], np.uint64), grown(row["tokens"], np.uint32).astype(np.uint64)
        before = np.concatenate((np.flatnonzero(words == END).astype(np.uint64), tokens[:-1]))
        pair, of = np.unique(before << np.uint64(32) | tokens, return_inverse=True)
        first, second = (pair >> np.uint64(32)).astype(np.int64), (pair & np.uint64(0xFFFFFFFF)).astype(np.int64)
        taught = np.bincount(of, np.repeat(np.array(row["learn"]), row["lengths"]), len(pair)).astype(np.int64)
        return cls(words, first, second, of, mixed(words[first] * np.uint64(3) + words[second]), taught)


# --- what chunks find out together ------------------------------------------------------------------

def _pair_counts(_, totals: np.ndarray, place: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, list[float]]:
    """How often a pair was taught, and whether this chunk is the one to count its tables."""
    teaches = np.flatnonzero(own[:, 0])[::-1]
    counts_it = np.full(len(totals), -1)
    counts_it[place[teaches]] = teaches
    told = np.stack([totals[place, 0], np.zeros(len(place), np.int64)], 1)
    told[counts_it[counts_it >= 0], 1] = 1
    return told, [float((totals == n).sum()) for n in (1, 2)]


@dataclass(frozen=True)
class Shared:
    """Totals after a sweep: training tokens, different words, customers and tables of the shared restaurant, and
    dishes there with one and two customers. ``discount`` holds for the words' restaurants."""
    discount: float
    tokens: float = 0
    words: float = 0
    customers: float = 0
    tables: float = 0
    ones: float = 0
    twos: float = 0

    @property
    def own_discount(self) -> float:
        return _discount(self.ones, self.twos)

    def word_chance(self, numbers: np.ndarray) -> np.ndarray:
        """Of words with ``numbers`` (..., customers and tables in the shared restaurant). What no text taught is one more word."""
        rest = (STRENGTH + self.own_discount * self.tables) / (self.words + 1)
        return (numbers[:, 2] - self.own_discount * numbers[:, 3] + rest) / (STRENGTH + self.customers)


def _discount(ones: float, twos: float) -> float:
    return min(max(ones / max(ones + 2 * twos, 1), 0.05), 0.95)


def _word_totals(before: Shared, sweep: int):
    """For each word: training tokens, tables of its restaurant, customers it sends to the shared restaurant, and
    their tables there."""
    def totals_of(keys: np.ndarray, totals: np.ndarray, place: np.ndarray, _) -> tuple[np.ndarray, list[float]]:
        customers = totals[:, 2]
        if sweep:
            weight = (STRENGTH + before.own_discount * before.tables) / (before.words + 1)
            tables = tables_for(customers, np.full(len(keys), weight), before.own_discount, keys + np.uint64(sweep))
        else:
            tables = np.minimum(customers, 1)
        told = np.concatenate((totals, tables[:, None]), 1)[place]
        return told, [float(x) for x in (totals[:, 0].sum(), (totals[:, 0] > 0).sum(), customers.sum(), tables.sum(),
                                         (customers == 1).sum(), (customers == 2).sum())]
    return totals_of


def seated(chunk: Chunk, taught: np.ndarray, numbers: np.ndarray | None, before: Shared, sweep: int) -> np.ndarray:
    """The tables of pairs taught so often, in a sweep after one that left ``numbers``; in sweep 0, one each."""
    tables = np.minimum(taught, 1)
    if not sweep:
        return tables
    some = np.flatnonzero(taught > 1)
    weight = (STRENGTH + before.discount * numbers[chunk.first[some], 1]) * before.word_chance(numbers)[chunk.second[some]]
    tables[some] = tables_for(taught[some], weight, before.discount, chunk.hash[some] + np.uint64(sweep))
    return tables


def score_texts(spark: SparkSession, docs: DataFrame, sweeps: int = SWEEPS, kept: int = KEPT) -> DataFrame:
    """Score ``docs`` (doc_id, text, learn and any others) by a model of those with ``learn``: doc_id, n_tokens,
    n_known (tokens that were taught), train_tokens, base_score and score, the log10 probability of the text by
    smoothed single words and by the model.

    Words are what lies between ASCII white space, A to Z in small letters; every text has an end as last token.
    Null and empty texts have only that, null in ``learn`` is false. Repeated rows teach and score each by itself.
    With nothing to learn from, all words are equally likely. Long texts are read whole. An empty table gives no rows."""
    key = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    chunks = keep_bucketed(spark, rows.mapInArrow(_chunks, f"chunk string, ids array<{key}>, learn array<boolean>, lengths array<long>,"
                                                           " words binary, tokens binary, n_tokens long"), "token-chunks", "chunk")
    tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    bits = part_bits(tokens)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk.read(row)
                yield from asked(row["chunk"], chunk.hash, chunk.taught[:, None], bits).to_batches()
        release_memory()

    def answers(rows: DataFrame, answer: Callable, name: str) -> tuple[DataFrame, list[float]]:
        told = keep(spark, rows.groupBy("part").applyInArrow(answered(answer), TOLD), name)
        sums = told.where("sums IS NOT NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
        return told.drop("sums"), [row[1] for row in sums]

    counts, ones_twos = answers(chunks.mapInArrow(pairs, ASKED), _pair_counts, "pair-counts")
    shared = [Shared(_discount(*(ones_twos or (0, 0))))]
    told = counts.withColumn("sweep", F.lit(-1))

    def read(own: pa.Table, told: pa.Table) -> tuple[dict, Chunk, np.ndarray, dict[int, np.ndarray]]:
        """A chunk with its pairs' counts and, by sweep, its words' numbers."""
        [row] = own.to_pylist()
        chunk = Chunk.read(row)
        of = lambda sweep: told.filter(pa.compute.equal(told["sweep"], sweep))
        numbers = {s: told_by(of(s), chunk.words, 4) for s in set(told["sweep"].to_pylist()) - {-1}}
        return row, chunk, told_by(of(-1), chunk.hash, 2), numbers

    def sweeping(sweep: int, before: Shared):
        def swept(own: pa.Table, told: pa.Table) -> pa.Table:
            row, chunk, pair, numbers = read(own, told)
            tables = seated(chunk, pair[:, 0] * pair[:, 1], numbers.get(sweep - 1), before, sweep)
            n = len(chunk.words)
            sums = [np.bincount(at, what, n) for at, what in ((chunk.second, chunk.taught), (chunk.first, tables), (chunk.second, tables))]
            return asked(row["chunk"], chunk.words, np.stack(sums, 1).astype(np.int64), bits)
        return swept

    def scored(own: pa.Table, told: pa.Table) -> pa.Table:
        row, chunk, pair, numbers = read(own, told)
        last, total = numbers[sweeps], np.zeros(len(pair))
        for sweep in range(sweeps - kept + 1, sweeps + 1):
            now, here = shared[sweep + 1], numbers[sweep]
            tables = seated(chunk, pair[:, 0], numbers.get(sweep - 1), shared[sweep], sweep)
            rest = (STRENGTH + now.discount * here[chunk.first, 1]) * now.word_chance(here)[chunk.second]
            total += (pair[:, 0] - now.discount * tables + rest) / (STRENGTH + here[chunk.first, 0])
        n = np.array(row["lengths"])
        starts, word, now = np.cumsum(n) - n, chunk.second[chunk.of], shared[-1]
        base = np.log10((last[:, 0] + 0.1) / (now.tokens + 0.1 * (now.words + 1)))
        return pa.table({"doc_id": pa.array(row["ids"], own.schema.field("ids").type.value_type), "n_tokens": pa.array(n),
                         "n_known": pa.array(np.add.reduceat((last[:, 0] > 0)[word].astype(np.int64), starts)),
                         "train_tokens": pa.array(np.full(len(n), int(now.tokens))), "base_score": pa.array(np.add.reduceat(base[word], starts)),
                         "score": pa.array(np.add.reduceat(np.log10(total / kept)[chunk.of], starts))})

    by_chunk = lambda told, work, kind: chunks.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(releasing(work), kind)
    for sweep in range(sweeps + 1):
        now = told.where(F.col("sweep").isin(-1, sweep - 1))
        words, sums = answers(by_chunk(now, sweeping(sweep, shared[-1]), ASKED), _word_totals(shared[-1], sweep), "word-totals")
        shared.append(Shared(shared[0].discount, *sums))
        told = told.union(words.withColumn("sweep", F.lit(sweep)))
    needed = told.where((F.col("sweep") < 0) | (F.col("sweep") >= sweeps - kept))
    return by_chunk(needed, scored, f"doc_id {key}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document. A tenth of the documents, by a hash of the id, is held out from learning."""
    held_out = F.coalesce(row_hash_split("doc_id", 10) == 0, F.lit(False))
    scores = score_texts(spark, read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
