"""Token counts that follow edits without encoding the whole text again.

A document's pre-tokens lie in segments, the leaves of a binary tree whose nodes hold the characters and
tokens below them. Leaves are stored with the text, so counting goes on where an earlier run ended.

An edit is found by descending on characters. Pre-tokens that end more than a character before it can't
change; after it they are split anew until they fall on a segment's old start, from where everything is as
before. Only that region is encoded again, and the sums above it are renewed. Edits that reach into the same
region are taken in together, so many edits of a long text cost no more than their regions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.byte_text import release_memory
from corvid.llm.common import free_name, keep
from corvid.llm.secrets import ALLOWED, KINDS, _allow_list, secret_spans
from corvid.llm.tokenizers import BytePairs, next_word, read_vocabulary, split_words
from corvid.session import read_table

SEGMENT = 64            # pre-tokens of a new segment
MOST_KNOWN = 1 << 19    # distinct pre-tokens whose counts a worker remembers
TREE = "struct<chars: array<int>, tokens: array<int>>"

Edit = tuple[int, int, str]     # start, end and the text that replaces it


class WordCounts(dict):
    """Tokens of a pre-token, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, word: str) -> int:
        if len(self) >= MOST_KNOWN:
            self.clear()
        self[word] = n = len(self.encode(word))
        return n


class TokenTree:
    """``chars`` and ``tokens`` hold the sums of node i's children 2i and 2i + 1; leaves are the second half."""

    def __init__(self, chars: Sequence[int], tokens: Sequence[int], counts: WordCounts):
        """A tree over stored leaves."""
        self.counts = counts
        self.encoded = 0        # characters encoded since then
        self.leaves = 1 << max(0, len(chars) - 1).bit_length()
        none = [0] * (self.leaves - len(chars))
        self.chars = [0] * self.leaves + list(chars) + none
        self.tokens = [0] * self.leaves + list(tokens) + none
        for node in range(self.leaves - 1, 0, -1):
            self._sum(node)

    @classmethod
    def of(cls, text: str, counts: WordCounts) -> TokenTree:
        words = split_words(text)
        parts = [words[i:i + SEGMENT] for i in range(0, len(words), SEGMENT)]
        return cls([sum(map(len, p)) for p in parts], [sum(map(counts.__getitem__, p)) for p in parts], counts)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def stored(self) -> dict[str, list[int]]:
        """The leaves that hold text."""
        used = [i for i in range(self.leaves, 2 * self.leaves) if self.chars[i]]
        return {"chars": [self.chars[i] for i in used], "tokens": [self.tokens[i] for i in used]}

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character before ``place``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if start + self.chars[node] < place:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, edits: Sequence[Edit]) -> None:
        """Take in ``edits``, in order, which refer to the text before them and gave ``text``. A pre-token may also depend
        on the two characters after it: an apostrophe on both letters of 're, and white space on its last character,
        which it leaves to a word that follows. So those that end there are split again."""
        done = shift = 0
        while done < len(edits):
            leaf, begin = self.leaf_at(edits[done][0] + shift - 1)
            last, old_end = leaf, begin + self.chars[leaf]      # the leaves that the region replaces, and their old end
            end, place, moved, words = 0, begin, 0, []
            while True:
                if done < len(edits) and edits[done][0] + shift < old_end + 2:
                    start, to, new = edits[done]
                    end, moved, done = to + shift, moved + len(new) - (to - start), done + 1
                elif last + 1 < 2 * self.leaves and (old_end < end or old_end + moved < place):
                    last += 1
                    old_end += self.chars[last]
                elif place >= len(text) or old_end >= end and place == old_end + moved:
                    break
                else:
                    words.append(next_word(text, place))
                    place += len(words[-1])
            if place >= len(text):
                last, done = 2 * self.leaves - 1, len(edits)
            self.encoded += place - begin
            self._replace(leaf, last, words)
            shift += moved

    def _replace(self, leaf: int, last: int, words: list[str]) -> None:
        """Deal pre-tokens out to leaves and renew the sums above."""
        each = max(SEGMENT, -(-len(words) // (last + 1 - leaf)))
        for i, node in enumerate(range(leaf, last + 1)):
            part = words[i * each:(i + 1) * each]
            self.chars[node], self.tokens[node] = sum(map(len, part)), sum(map(self.counts.__getitem__, part))
        low, high = leaf // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2


def apply_edits(text: str, tree: TokenTree, edits: Iterable[Edit]) -> str:
    """The text after ``edits``, which don't overlap and refer to the text as given; the tree follows."""
    edits, parts, at = sorted(edits), [], 0
    for start, end, new in edits:
        parts += [text[at:start], new]
        at = end
    text = "".join(parts) + text[at:]
    tree.edit(text, edits)
    return text


def secret_edits(text: str, allow=_allow_list(ALLOWED)) -> list[Edit]:
    """Replace every secret by its kind in angle brackets."""
    edits, at = [], 0
    for start, end, kind in secret_spans(text, allow):
        if start >= at:
            edits.append((start, end, f"<{KINDS[kind]}>"))
            at = end
        elif end > at:
            edits[-1] = (edits[-1][0], end, edits[-1][2])
            at = end
    return edits


def plant_trees(docs: DataFrame, vocabulary: BytePairs, into: str = "tree") -> DataFrame:
    """``docs`` (text and any others) with the leaves of each text's tree in the column ``into``, to be stored. Null texts
    have no leaves."""
    @F.arrow_udf(TREE)
    def planted(texts: pa.Array) -> pa.Array:
        counts = WordCounts(vocabulary.encode)
        return pa.array([TokenTree.of(t.as_py() or "", counts).stored() for t in texts], TREE_TYPE)

    return docs.withColumn(into, planted("text"))


TREE_TYPE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
EDITS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("new", pa.string())]))


def edit_texts(trees: DataFrame, edits: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """``trees`` (doc_id, text, tree as ``plant_trees`` leaves it, and any others) after ``edits`` (doc_id, start, end, new),
    with chars_encoded, the characters that had to be encoded for them. Text and tree of other documents stay as they
    are. Edits of one document don't overlap and refer to its text as stored; rows with the same doc_id are all
    edited, rows without an id never."""
    name = free_name(trees, "edits")
    of = edits.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "new")).alias(name))
    return _edited(trees.join(of, "doc_id", "left"), name, vocabulary).select(*[F.col(f"`{c}`") for c in trees.columns], "chars_encoded")


def _edited(trees: DataFrame, edits: str, vocabulary: BytePairs) -> DataFrame:
    """``trees`` with text and tree after the edits in a column, and chars_encoded."""
    columns = [c for c in trees.columns if c not in ("text", "tree")]
    texts = trees.schema.fieldNames().index("text"), trees.schema.fieldNames().index("tree"), trees.schema.fieldNames().index(edits)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(vocabulary.encode)
        for batch in batches:
            text, tree, encoded = [], [], []
            for old, leaves, changes in zip(*[batch.column(i) for i in texts]):
                old, leaves, changes, n = old.as_py(), leaves.as_py(), changes.as_py(), 0
                if changes:
                    now = TokenTree(leaves["chars"], leaves["tokens"], counts)
                    old, leaves, n = apply_edits(old or "", now, [(e["start"], e["end"], e["new"]) for e in changes]), now.stored(), now.encoded
                text.append(old)
                tree.append(leaves)
                encoded.append(n)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], pa.array(text, pa.string()), pa.array(tree, TREE_TYPE),
                                              pa.array(encoded, pa.int64())], [*columns, "text", "tree", "chars_encoded"])
        release_memory()

    kinds = "".join(f"`{c}` {trees.schema[c].dataType.simpleString()}, " for c in columns)
    return trees.mapInArrow(edited, f"{kinds}text string, tree {TREE}, chars_encoded long")


def count_tokens_without_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after its secrets are replaced: doc_id, n_tokens, n_edits, n_tokens_edited and
    chars_encoded (again, for the edits). The trees are stored before the edits are made."""
    vocabulary = read_vocabulary()
    trees = keep(spark, plant_trees(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary), "token-trees")

    @F.arrow_udf("array<struct<start: int, end: int, new: string>>")
    def edits(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "end", "new"), e)) for e in secret_edits(t.as_py() or "")] for t in texts], EDITS_TYPE)

    total = lambda tree: F.aggregate(f"{tree}.tokens", F.lit(0).cast("long"), lambda n, x: n + x)
    rows = trees.select("doc_id", "text", "tree", total("tree").alias("n_tokens"), edits("text").alias("edits"))
    return _edited(rows, "edits", vocabulary).select(
        "doc_id", "n_tokens", F.size("edits").cast("long").alias("n_edits"), total("tree").alias("n_tokens_edited"), "chars_encoded")
