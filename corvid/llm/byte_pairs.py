"""Byte-level BPE encoding that encodes every distinct word of the corpus once, and decoding.

A text is a sequence of pre-tokens, most of which occur again and again. Documents are taken in chunks.
Each chunk is reduced to its distinct words and, for every document, the places of its words among them.
The words of all chunks are dealt out by hash, so that all copies of a word meet in one task, which
encodes it once; their ids return to the chunks, where each document's are joined by place. A frequent
word travels once per chunk, not once per occurrence, so no task gets more rows for it than there are
chunks."""

from __future__ import annotations

import uuid
from array import array
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.byte_text import release_memory
from corvid.llm.common import keep_bucketed
from corvid.llm.tokenizers import BytePairs, read_vocabulary, split_words
from corvid.session import read_table

CHUNK_BYTES = 16 << 20      # of text; a longer document is a chunk of its own
WORD_GROUPS = 1024          # that all words are dealt into; a task holds the distinct words of one group
_codec = pa.Codec("zstd", compression_level=6)


def packed(items: list[bytes]) -> bytes:
    """A list of byte strings as one compressed string: how many, their lengths, their bytes."""
    raw = b"".join((np.uint32(len(items)).tobytes(), np.fromiter(map(len, items), np.uint32, len(items)).tobytes(), *items))
    return np.uint32(len(raw)).tobytes() + _codec.compress(raw, asbytes=True)


def unpacked(data: bytes) -> list[bytes]:
    raw = _codec.decompress(data[4:], int(np.frombuffer(data, np.uint32, 1)[0]), asbytes=True)
    n = int(np.frombuffer(raw, np.uint32, 1)[0])
    ends = np.cumsum(np.frombuffer(raw, np.uint32, n, 4), dtype=np.int64) + 4 + 4 * n
    return [raw[a:b] for a, b in zip([4 + 4 * n, *ends.tolist()], ends.tolist())]


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers compressed with their lowest bytes first, then the next ones, and so on."""
    return packed([numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()])


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(unpacked(data)[0], np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _chunk(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row: the documents, their numbers of words, the words' places in order of frequency, where each
    of these stands in the groups, and the groups."""
    found: dict[str, int] = defaultdict(lambda: len(found))
    places, lengths = array("I"), []
    for text in texts:
        words = split_words(text.as_py() or "")
        lengths.append(len(words))
        places.extend(map(found.__getitem__, words))
    place = np.frombuffer(places, np.uint32) if places else np.zeros(0, np.uint32)
    common = np.argsort(-np.bincount(place, minlength=len(found)), kind="stable")
    rank = np.empty(len(found), np.uint32)
    rank[common] = np.arange(len(found))
    words = [w.encode() for w in found]
    group = np.fromiter((crc32(w) % WORD_GROUPS for w in words), np.int64, len(words))
    dealt = np.argsort(group, kind="stable")
    standing = np.empty(len(words), np.uint32)
    standing[dealt] = np.arange(len(words))
    ends = np.searchsorted(group[dealt], np.arange(WORD_GROUPS + 1))
    groups = [packed([words[i] for i in dealt[a:b].tolist()]) if b > a else None for a, b in zip(ends, ends[1:])]
    one = lambda value, kind: pa.array([value], kind)
    return pa.RecordBatch.from_arrays(
        [one(uuid.uuid4().hex, pa.string()), one(ids.to_pylist(), pa.list_(ids.type)), one(lengths, pa.list_(pa.int64())),
         one(_planes(rank[place]), pa.binary()), one(_planes(standing[common]), pa.binary()), one(groups, pa.list_(pa.binary()))],
        ["chunk", "ids", "lengths", "places", "standing", "words"])


def _chunks(most: int):
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
            start = size = 0
            for i, more in enumerate([*sizes, most]):
                if i > start and size + more > most:
                    yield _chunk(batch["id"][start:i], batch["text"][start:i])
                    release_memory()
                    start, size = i, 0
                size += more
    return chunks


def _encoder(vocabulary: BytePairs):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; what is known of one group is dropped when the next begins."""
        now, known = None, {}
        for batch in batches:
            out = []
            for group, words in zip(batch["word_group"].to_pylist(), batch["words"].to_pylist()):
                if group != now:
                    now, known = group, {}
                words = unpacked(words)
                for w in words:
                    if w not in known:
                        known[w] = np.array(vocabulary.encode(w.decode()), "<u4").tobytes()
                out.append(packed([known[w] for w in words]))
            yield pa.RecordBatch.from_arrays([batch["chunk"], batch["word_group"], pa.array(out, pa.binary())],
                                             ["chunk", "word_group", "tokens"])
        known.clear()
        release_memory()
    return encoded


def bytes_of(ids: bytes, table: list[bytes]) -> bytes:
    """The bytes that ids stand for, each looked up in the vocabulary's table."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _joiner(vocabulary: BytePairs, decode: bool):
    def joined(chunk: pa.Table, words: pa.Table) -> pa.Table:
        """The documents of a chunk with their ids, from the encoded groups of its words."""
        release_memory()
        order = np.argsort(words["word_group"].to_numpy())
        tokens = [t for i in order for t in unpacked(words["tokens"][int(i)].as_py())]
        ids, out = [], []
        for row in chunk.to_pylist():
            by_rank = [tokens[i] for i in _numbers(row["standing"]).tolist()]
            places, at = _numbers(row["places"]), 0
            for n in row["lengths"]:
                out.append(b"".join(map(by_rank.__getitem__, places[at:at + n].tolist())))
                at += n
            ids += row["ids"]
        columns = {"id": pa.array(ids, chunk.schema.field("ids").type.value_type), "tokens": pa.array(out, pa.binary())}
        if decode:
            columns["decoded"] = pa.array((bytes_of(x, vocabulary.tokens) for x in out), pa.binary())
        return pa.table(columns)
    return joined


def encode_texts(spark: SparkSession, docs: DataFrame, vocabulary: BytePairs, decode: bool = False, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ``tokens``, the text's ids as little-endian 32-bit integers. Null
    and empty texts have none. With ``decode``, also ``decoded``, the bytes that the ids stand for. Smaller chunks take less memory and
    more disk."""
    key = docs.schema["doc_id"].dataType.simpleString()
    chunks = keep_bucketed(spark, docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(
        _chunks(chunk_bytes), f"chunk string, ids array<{key}>, lengths array<long>, places binary, standing binary, words array<binary>"),
        "word-chunks", "chunk")
    encoded = (chunks.select("chunk", F.posexplode("words").alias("word_group", "words")).where("words IS NOT NULL")
               .repartition("word_group").sortWithinPartitions("word_group")
               .mapInArrow(_encoder(vocabulary), "chunk string, word_group int, tokens binary"))
    return (chunks.drop("words").groupBy("chunk").cogroup(encoded.groupBy("chunk"))
            .applyInArrow(_joiner(vocabulary, decode), f"id {key}, tokens binary" + ", decoded binary" * decode).withColumnRenamed("id", "doc_id"))


def decode_tokens(tokens: str, vocabulary: BytePairs) -> Column:
    """The bytes that a column of stored ids stands for; null for null."""
    @F.pandas_udf("binary")
    def decoded(column: pd.Series) -> pd.Series:
        return column.map(lambda ids: bytes_of(ids, vocabulary.tokens), na_action="ignore")

    return decoded(F.col(tokens))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the bytes decoded from them."""
    encoded = encode_texts(spark, read_table(spark, data_dir, "documents"), read_vocabulary(), decode=True)
    return encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
