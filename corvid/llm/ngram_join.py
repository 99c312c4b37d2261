"""Similarity join of texts on their word n-grams, and the groups that its links form.

Two texts link when the Jaccard similarity of their sets of n-grams reaches a threshold. Texts with equal
sets are one class and take part once. A pair can only link if it shares an n-gram among the first few of
each set, with n-grams in one order for all texts, rare ones first. Texts are therefore listed under
these n-grams, and candidates have to pass filters on length, on the n-gram's position in both sets, and
on how the rest of the sets spreads over ranges of the hash.

A list doesn't compare all its texts with each other. Its hub, the text in which the n-gram comes first, is
compared with every other. Texts that link to the hub are in one group already, whatever their links
to each other; only the rest of a list is compared with all of it. Every pair is verified once, on the
whole sets, and no link between groups is lost."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.byte_text import LOWER, WHITE, hashes, mixed, pieces, release_memory, releasing, runs
from corvid.llm.common import FREQUENT, attach_per_key, keep, keep_bucketed, settle
from corvid.llm.exchange import ASKED, TOLD, answered, asked, grown, part_bits, shrunk, told
from corvid.llm.groups import connected
from corvid.session import read_table

CHUNK_BYTES = 1 << 20   # of text, so that rows stay small; a longer text is a chunk of its own
WORD_BYTES = 6          # of text for a word, about
COUNTERS = 4            # for each word; only the order depends on them
RANGES = 32             # of the hash, for the filter on the rest of the sets
MARKS = 8               # bits for each text whose set is needed
MOST_MARKS = 1 << 27    # beyond, more sets than needed are shuffled, but each once
TASK_NGRAMS = 1 << 21   # that one hub is compared with in one task


@dataclass(frozen=True)
class Similarity:
    """N-grams of ``words`` words; texts link from ``percent`` percent of Jaccard similarity on."""
    words: int = 3
    percent: int = 90

    def sets(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashed n-grams of every text, sorted and distinct, and where each text's set starts, with
        the end as last. A text with fewer words has their whole sequence as its only n-gram."""
        word, end = runs(~WHITE[data], starts)
        hashed = hashes(LOWER[data], word, end)
        text = np.searchsorted(starts, word, "right") - 1
        count = np.bincount(text, minlength=len(starts) - 1)
        begin = np.cumsum(count) - count
        full = max(0, len(word) - self.words + 1)
        gram = np.full(full, np.uint64(self.words), np.uint64)
        for i in range(self.words):
            gram = mixed(gram + hashed[i:i + full])
        inside = text[:full] == text[self.words - 1:]
        short = np.flatnonzero((count > 0) & (count < self.words))
        few = count[short].astype(np.uint64)
        for i in range(self.words - 1):
            has = count[short] > i
            few[has] = mixed(few[has] + hashed[begin[short[has]] + i])
        text, gram = np.concatenate((text[:full][inside], short)), np.concatenate((gram[inside], few))
        order = np.lexsort((gram, text))
        text, gram = text[order], gram[order]
        new = np.ones(len(gram), bool)
        new[1:] = (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])
        return gram[new], np.searchsorted(text[new], np.arange(len(starts)))

    def prefix(self, n: np.ndarray) -> np.ndarray:
        """How many n-grams of a set of n a text is listed under."""
        return np.where(n > 0, n + (-self.percent * n // 100) + 1, 0)

    def possible(self, n: str, at: str, m: str, to: str) -> Column:
        """Whether sets of sizes ``n`` and ``m`` can link with their first common n-gram at positions ``at``
        and ``to``."""
        p = self.percent
        return F.expr(f"100 * least({n}, {m}) >= {p} * greatest({n}, {m}) AND "
                      f"{100 + p} * least({n} - {at}, {m} - {to}) >= {p} * ({n} + {m})")

    def linked(self, common: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
        return 100 * common >= self.percent * (n + m - common)


CHUNK = "chunk string, ids array<long>, lengths array<array<int>>, texts array<binary>, bytes long"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in chunks, compressed in groups."""
    def joined(rows: list[tuple]) -> pa.RecordBatch:
        ids, lengths, texts = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())),
             pa.array([list(lengths)], pa.list_(pa.list_(pa.int32()))), pa.array([list(texts)], pa.list_(pa.binary())),
             pa.array([int(np.concatenate(lengths).sum())])], ["chunk", "ids", "lengths", "texts", "bytes"])

    rows, size = [], 0
    for batch in batches:
        for part, data, starts in pieces(batch["text"]):
            rows.append((batch["doc_id"][part], np.diff(starts), shrunk(data)))
            size += len(data)
            if size >= CHUNK_BYTES:
                yield joined(rows)
                rows, size = [], 0
    if rows:
        yield joined(rows)


def _texts_with(_, totals: np.ndarray, place: np.ndarray, __) -> tuple[np.ndarray, list[float]]:
    return totals[place], []


def describe_sets(spark: SparkSession, docs: DataFrame, how: Similarity) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the size n of its set, two sums that are equal for equal sets, its
    n-grams per range of the hash, and of the first n-grams in the common order those that other texts have too,
    each with its place (at).

    Rare n-grams come first. They are counted in about COUNTERS counters for each word of the corpus, dealt over
    tasks, so that the order is as fine for a large corpus as for a small one."""
    chunks = keep_bucketed(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_chunks, CHUNK), "text-chunks", "chunk")
    words = (chunks.agg(F.sum("bytes")).first()[0] or 0) // WORD_BYTES
    bits, shift = part_bits(words), np.uint64(63 - int(COUNTERS * words + 1).bit_length())

    def read(row: dict) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of all texts of a chunk, and the size of each one's set."""
        grams, n = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for text, lengths in zip(row["texts"], row["lengths"]):
            gram, first = how.sets(grown(text, np.uint8), np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))
            grams.append(gram)
            n.append(np.diff(first))
        return np.concatenate(grams), np.concatenate(n)

    def counters(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The chunk's different counters, each n-gram's place among them, and how many n-grams each has."""
        return np.unique(grams >> shift << shift, return_inverse=True, return_counts=True)

    def asking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                different, _, count = counters(read(row)[0])
                yield from asked(row["chunk"], different, count[:, None], bits).to_batches()
        release_memory()

    def described(own: pa.Table, found: pa.Table) -> pa.Table:
        [row] = own.to_pylist()
        grams, n = read(row)
        text, first = np.repeat(np.arange(len(n)), n), np.cumsum(np.append(0, n))
        listed, at, length = grams, np.zeros(0, np.int64), np.zeros(len(n), np.int64)
        if len(grams):
            different, place, _ = counters(grams)
            texts = told(found, different, 1)[place, 0]
            order = np.lexsort((grams, texts, text))
            at = np.arange(len(grams)) - np.repeat(first[:-1], n)
            chosen = (at < np.repeat(how.prefix(n), n)) & (texts[order] > 1)
            listed, at, length = grams[order][chosen], at[chosen], np.bincount(text[chosen], minlength=len(n))
        starts = pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32())
        sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(grams + np.uint64(salt)), dtype=np.uint64))) for salt in (1, 2)]
        spread = np.bincount(text * RANGES + (grams >> np.uint64(59)).astype(np.int64), minlength=len(n) * RANGES)
        return pa.table({"doc_id": pa.array(row["ids"], pa.int64()), "n": pa.array(n, pa.int32()),
                         **{f"sum{i}": pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for i, s in enumerate(sums, 1)},
                         "listed": pa.ListArray.from_arrays(starts, pa.array(listed.view(np.int64))),
                         "at": pa.ListArray.from_arrays(starts, pa.array(at, pa.int32())),
                         "spread": pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * RANGES, pa.int32()), pa.array(spread, pa.int32()))})

    counts = chunks.mapInArrow(asking, ASKED).groupBy("part").applyInArrow(answered(_texts_with), TOLD)
    return chunks.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        releasing(described), "doc_id long, n int, sum1 long, sum2 long, listed array<long>, at array<int>, spread array<int>")


def _found_in(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Inner join of ``rows`` with ``table`` (ngram, texts and any others) on the n-gram. N-grams with more than
    one in FREQUENT of all rows are joined by broadcast, so that no list has to meet in one task."""
    total = table.agg(F.sum("texts")).first()[0] or 0
    frequent = F.broadcast(table.where(F.col("texts") * FREQUENT > total))
    return (rows.join(frequent, "ngram")
            .union(rows.join(frequent.select("ngram"), "ngram", "left_anti").join(table.where(F.col("texts") * FREQUENT <= total), "ngram")))


def _verified(spark: SparkSession, docs: DataFrame, sets: DataFrame, pairs: DataFrame, how: Similarity) -> DataFrame:
    """Those of ``pairs`` (a, b), each different and given once, that link."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("spread").alias(f"spread_{name}"))
    apart = "aggregate(zip_with(spread_a, spread_b, (x, y) -> abs(x - y)), 0, (x, y) -> x + y)"
    pairs = keep(spark, pairs.join(side("a"), "a").join(side("b"), "b")
                 .where(f"{100 + how.percent} * {apart} <= {100 - how.percent} * (n_a + n_b)")
                 .select("a", "b", "n_a"), "candidate-pairs")
    texts = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    marks = min(MOST_MARKS, max(1024, MARKS * texts.count()))
    mark = lambda c: F.pmod(F.xxhash64(c), F.lit(marks)).cast("int")
    words = texts.select(mark("id").alias("m")).groupBy(F.expr("m div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, m % 64))").alias("bits")).toArrow()
    bits = np.zeros(-(-marks // 64), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch["mark"].to_numpy()]))
            for rows, data, starts in pieces(batch["text"]):
                gram, first = how.sets(data, starts)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][rows], pa.array(
                    [gram[i:j].tobytes() for i, j in zip(first, first[1:])], pa.binary())], ["doc_id", "grams"])

    grams = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    grams = grams.withColumn("mark", mark("doc_id")).mapInArrow(whole, "doc_id long, grams binary")
    parts = pairs.groupBy("b").agg((F.sum(F.col("n_a").cast("long")) / TASK_NGRAMS + 1).cast("int").alias("parts"))
    hubs = grams.join(parts, grams["doc_id"] == parts["b"]).select(
        F.col("b").alias("hub"), F.col("grams").alias("hub_grams"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("hub_part"))
    others = (pairs.join(parts, "b").join(grams, F.col("a") == F.col("doc_id"))
              .select("a", "b", "grams", F.pmod(F.xxhash64("a"), "parts").cast("int").alias("part")))

    def compared(others: pa.Table, hubs: pa.Table) -> pa.Table:
        links = set()
        for hub, of in zip(hubs["hub_grams"].to_pylist(), hubs["hub"].to_pylist()):
            hub = np.frombuffer(hub, np.uint64)
            for a, grams in zip(others["a"].to_pylist(), others["grams"]):
                grams = np.frombuffer(grams.as_buffer(), np.uint64)
                place = np.minimum(np.searchsorted(hub, grams), len(hub) - 1)
                if how.linked(np.count_nonzero(hub[place] == grams), len(grams), len(hub)):
                    links.add((a, of))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return keep(spark, others.groupBy("b", "part").cogroup(hubs.groupBy("hub", "hub_part")).applyInArrow(releasing(compared), "a long, b long"), "links")


def group_similar(spark: SparkSession, docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """``_groups`` as a stored table; what it took to find them is dropped."""
    return settle(spark, "similar-texts", lambda: _groups(spark, docs, how))


def _groups(spark: SparkSession, docs: DataFrame, how: Similarity) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_shingles (the size of the text's set) and component_id, the smallest
    doc_id that links reach from it. Texts without words link with nothing, rows without an id are groups
    of their own with no component_id. Of an id with several texts, each is judged by itself."""
    described = keep(spark, describe_sets(spark, docs, how), "ngram-sets")
    classes = keep(spark, described.where("n > 0 AND doc_id IS NOT NULL").groupBy("sum1", "sum2")
                   .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "equal-sets")
    sets = described.join(classes, ["sum1", "sum2", "doc_id"]).dropDuplicates(["sum1", "sum2", "doc_id"])
    sets = keep(spark, sets.select("doc_id", "n", "listed", "at", "spread"), "distinct-sets")
    rows = (sets.select("doc_id", "n", F.explode(F.arrays_zip("at", F.col("listed").alias("ngram"))).alias("listed"))
            .select("doc_id", "n", "listed.at", "listed.ngram"))
    # N-grams that are listed for one text only are left out by their counts alone, before hubs are chosen.
    shared = keep(spark, rows.groupBy("ngram").agg(F.count("*").alias("texts")).where("texts > 1"), "shared-ngrams")
    rows = keep(spark, _found_in(rows, shared).drop("texts"), "shared-rows")
    hubs = keep(spark, rows.groupBy("ngram").agg(F.min(F.struct("at", "n", "doc_id")).alias("hub"), F.count("*").alias("texts"),
                                                 F.min("n").alias("least")), "ngram-hubs")
    lists = keep(spark, _found_in(rows, hubs).where("doc_id != hub.doc_id"), "ngram-lists")
    near = lists.where(how.possible("n", "at", "hub.n", "hub.at"))
    links = _verified(spark, docs, sets, near.select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).distinct(), how)

    # Texts that don't link to their list's hub, where the list has one short enough for them to link with.
    open_rows = (lists.where(f"{100 + how.percent} * (n - at) >= {how.percent} * (n + least)").withColumn("b", F.col("hub.doc_id"))
                 .join(links.withColumnRenamed("a", "doc_id"), ["doc_id", "b"], "left_anti"))
    rest = open_rows.select("ngram", F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"))
    other = lists.select("ngram", F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("at").alias("at_b"))
    more = (rest.join(other, "ngram").where("a != b").where(how.possible("n_a", "at_a", "n_b", "at_b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tried = near.select(F.greatest("doc_id", "hub.doc_id").alias("a"), F.least("doc_id", "hub.doc_id").alias("b")).distinct()
    links = links.union(_verified(spark, docs, sets, more.join(tried, ["a", "b"], "left_anti"), how))

    groups = connected(spark, links)
    classes = keep(spark, classes.join(groups, classes["doc_id"] == groups["node"], "left")
                   .select(F.concat_ws(":", "sum1", "sum2").alias("set"), "copies", F.coalesce("component", "doc_id").alias("component")), "set-groups")
    found = attach_per_key(described.withColumn("set", F.concat_ws(":", "sum1", "sum2")), classes, "set", "copies", "doc_id", "group")
    return found.select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                        F.when(F.col("n") > 0, F.col("group.component")).otherwise(F.col("doc_id")).alias("component_id"))


def link_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return group_similar(spark, read_table(spark, data_dir, "documents"), Similarity(3, 90))
