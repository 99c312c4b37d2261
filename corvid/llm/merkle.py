"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to it.

Rows are leaves of their group's tree, in order of their key. Every RUN consecutive nodes have the digest of
their joined digests as parent, up to one node, the group's root; the roots of all groups form a last tree.

A tree is built in aligned blocks of BLOCK leaves. A block keeps each of its levels as one string of
hexadecimal digests, in which a node's run is a substring of fixed width: its digest is the parent, and
what lies on either side of the node is its part of the proof. The top nodes of blocks are the leaves of the
next round of blocks. So no task holds more than a block, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.llm.common import attach_per_key, keep

RUN = 3
LEVELS = 6              # of a block
BLOCK = RUN**LEVELS
HEX = 64                # characters of a digest


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: every value as its length in bytes, a colon and the value as text, or - if null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _nodes(level: Column, start: Column, count: Column) -> Column:
    """``count`` digests of a level from number ``start`` on, as text; fewer at its end."""
    return F.substring(level, start * HEX + 1, count * HEX).cast("string")


def _placed(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, leaf and any others) with place, counted from 0 within the tree in order of the key,
    and total, the tree's number of leaves. Rows are sorted into ranges; each range counts for itself."""
    ranged = keep(spark, leaves.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("tree", "key", "leaf", "row")
                  .withColumn("part", F.spark_partition_id()), "ranged-leaves")
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
              .select("tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(Window.partitionBy("tree")).alias("total")))
    inside = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "leaf", "row")) - 1
    return (ranged.withColumn("inside", inside).join(starts, ["tree", "part"])
            .withColumn("place", F.col("start") + F.col("inside")).drop("part", "row", "start", "inside"))


def _blocks(spark: SparkSession, placed: DataFrame) -> DataFrame:
    """(tree, block, total, leaves, levels): the blocks of trees, each with its levels from the leaves up. A tree
    of one block ends at its root, the blocks of others all end at the same height."""
    below = F.array(*[F.lit(RUN**i) for i in range(LEVELS)])
    height = F.size(F.filter(below, lambda n: n < F.col("total")))
    parents = lambda level: F.array_join(F.transform(F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (RUN * HEX)).cast("int") - 1),
                                                     lambda i: digest(_nodes(level, i * RUN, F.lit(RUN)))), "").cast("binary")
    others = [c for c in placed.columns if c not in ("tree", "total", "place", "key")]
    return keep(spark, placed.groupBy("tree", "total", F.floor(F.col("place") / BLOCK).alias("block"))
                .agg(F.array_sort(F.collect_list(F.struct("place", *others))).alias("leaves"))
                .withColumn("levels", F.aggregate(F.slice(below, F.lit(1), height), F.array(F.array_join("leaves.leaf", "").cast("binary")),
                                                  lambda levels, _: F.array_append(levels, parents(F.element_at(levels, -1))))), "blocks")


def _flanks() -> Column:
    """For a leaf ``x`` of a block, the nodes left and right of it in its run, then those of each node above it."""
    def of(level: Column, i: Column, place: Column) -> Column:
        node = F.floor(place / F.element_at(F.array(*[F.lit(RUN**i) for i in range(LEVELS + 1)]), i + 1))
        inside = node % RUN
        return F.struct(_nodes(level, node - inside, inside).alias("left"), _nodes(level, node + 1, RUN - 1 - inside).alias("right"))
    below = F.slice("levels", F.lit(1), F.size("levels") - 1)
    return F.transform("leaves", lambda x: F.struct(x.alias("x"), F.transform(below, lambda level, i: of(level, i, x.place % BLOCK)).alias("path")))


def _proved(spark: SparkSession, placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The blocks of ``placed`` with ``above``, the proof of their top node, and each tree's root. Every round
    has a BLOCK-th of the nodes of the one before."""
    blocks = _blocks(spark, placed)
    top = F.element_at("levels", -1).cast("string")
    if not blocks.where(f"total > {BLOCK}").limit(1).count():
        nothing = F.array().cast("array<struct<left:string,right:string>>")
        return blocks.withColumn("above", nothing), blocks.select("tree", top.alias("root"), "total")
    tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), top.alias("leaf"))
    upper, roots = _proved(spark, tops)
    above = (upper.select("tree", "above", F.explode(_flanks()).alias("f"))
             .select("tree", F.col("f.x.place").alias("block"), F.concat("f.path", "above").alias("above")))
    counts = blocks.groupBy("tree").agg(F.first("total").alias("total"))
    return blocks.join(above, ["tree", "block"]), roots.drop("total").join(counts, "tree")


def build_manifest(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """For each of ``rows`` (key, group, leaf and any others): the row itself as struct ``row``, leaf, subroot, the
    digest of the row's group, root, the digest of all groups, and path, the row's proof: for each level up to the
    root, the digests left and right of it.

    Leaves are in order of their key, null first, and rows with the same key in order of their digests, so that
    repeated rows give the same tree in any order. Groups are in order of their bytes, null first. A lone node
    is its tree's root. An empty table gives no rows."""
    name = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))      # null first
    leaves = rows.select(name.alias("tree"), "key", "leaf", F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("own"))
    blocks, subroots = _proved(spark, _placed(spark, keep(spark, leaves, "leaves")))       # sorting reads them twice
    groups, roots = _proved(spark, _placed(spark, subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"), F.struct("tree", "total").alias("own"))))
    groups = (groups.select("above", F.explode(_flanks()).alias("f"), "tree").join(F.broadcast(roots.drop("total")), "tree")       # one row
              .select("f.x.own.tree", "f.x.own.total", F.col("f.x.leaf").alias("subroot"), "root", F.concat("f.path", "above").alias("above_group")))
    found = attach_per_key(blocks, keep(spark, groups, "group-digests"), "tree", "total", "block", "in")
    return (found.select("above", F.col("in").alias("g"), F.explode(_flanks()).alias("f"))
            .select(F.col("f.x.own").alias("row"), "f.x.leaf", "g.subroot", "g.root", F.concat("f.path", "above", "g.above_group").alias("path")))


def proof_digest(path: str) -> Column:
    """The digest of all digests in a proof, from the leaf's level up, left to right."""
    return digest(F.array_join(F.flatten(F.transform(path, lambda s: F.array(s.left, s.right))), ""))


def folded(leaf: str, path: str) -> Column:
    """The root that follows from a row's digest and its proof. It equals the manifest's root only if the row is
    the one that the manifest was made from."""
    return F.aggregate(path, F.col(leaf), lambda node, s: digest(F.concat(s.left, node, s.right)))
