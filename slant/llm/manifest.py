"""A Merkle tree over the rows of a dataset, with proofs for all rows.

Rows are leaves in the order of a key, one tree for each group of rows; the
groups' roots are the leaves of one more tree.  Runs of ``RUN`` nodes are
hashed into one, level by level.  Only every second level is written.  To
prove a row, the missing level of each aligned subtree of ``RUN ** 2`` nodes
is made again from the stored nodes below it, gives its siblings and is
dropped.

All digests are SHA-256 in lower-case hexadecimal, and the nodes of a run
are hashed as that text, one after the other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slant.session import new_path, write_table

#: Nodes hashed into one.
RUN = 16

_PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value with its length in bytes, or ``-`` for null."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*(part(c.cast("string")) for c in columns)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path, from the leaf to the root and from left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


@dataclass
class Manifest:
    """The stored levels of the trees of all groups (``levels``) and of the
    tree over their roots (``top``), the lowest ones first."""

    levels: list[DataFrame]
    top: list[DataFrame]

    @property
    def root(self) -> str | None:
        """The digest of the whole dataset; none if it has no rows."""
        last = self.top[-1].select("node").first()
        return last and last.node


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each tree, and ``nodes``, its size.

    Ranges of the order are sorted apart from each other, so a tree of any
    size is spread over all tasks; only its number of rows in each range is
    summed up.  Equal rows are told apart by where they were read.
    """
    spark = rows.sparkSession
    order = [F.col("tree"), *(F.col(c).asc_nulls_first() for c in order), F.col("read")]
    spread = rows.withColumn("read", F.monotonically_increasing_id()).repartitionByRange(*order)
    row = F.monotonically_increasing_id()
    ranges = spread.sortWithinPartitions(*order).drop("read").withColumn("row", row)
    ranges = write_table(ranges.withColumn("range", F.shiftright("row", 33)), new_path(spark, "manifest"))
    held = ranges.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("held"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("range")) - F.col("held")
    held = held.select(
        "tree", "range", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("nodes")
    )
    return ranges.join(held, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop(
        "range", "row", "shift"
    )


def _subtrees(level: DataFrame, *kept: str) -> DataFrame:
    """The aligned subtrees of a level: their nodes in order, and the level
    above, made from them.  A tree's last node left is its root and stays."""
    block = F.floor(F.col("place") / RUN**2).alias("block")
    below = F.array_sort(F.collect_list(F.struct("place", "node", *kept)))
    rows = level.groupBy("tree", "nodes", block).agg(below.alias("below"))
    runs = F.sequence(F.lit(1), F.size("below"), F.lit(RUN))
    join = lambda i: F.sha2(F.array_join(F.slice(F.col("below.node"), i, F.lit(RUN)), ""), 256)
    return rows.withColumn("above", F.when(F.col("nodes") > 1, F.transform(runs, join)).otherwise(F.col("below.node")))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Every second level of the trees over ``leaves``, up to their roots."""
    spark, levels = leaves.sparkSession, [leaves]
    while not levels[-1].where("nodes > 1").isEmpty():
        whole = F.sha2(F.array_join("above", ""), 256)
        node = F.when(F.col("nodes") > RUN, whole).otherwise(F.col("above")[0])
        size = F.ceil(F.col("nodes") / RUN**2).alias("nodes")
        above = _subtrees(levels[-1]).select("tree", F.col("block").alias("place"), size, node.alias("node"))
        levels.append(write_table(above, new_path(spark, "manifest")))
    return levels


def write_manifest(rows: DataFrame, group: str, key: str, digest: str, keep: tuple[str, ...] = ()) -> Manifest:
    """Hash all rows into one root, by ``group`` and within it by ``key``.

    ``digest`` names the rows' own digests.  Nulls come first and form a
    group of their own; rows with equal keys follow by digest.  Columns in
    ``keep`` stay with the leaves as one struct, ``kept``.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*keep) if keep else F.lit(None).cast("string")
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("node"), kept.alias("kept"))
    spark = rows.sparkSession
    levels = _levels(write_table(_numbered(leaves, ["key", "node"]), new_path(spark, "manifest")))
    roots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    return Manifest(levels, _levels(write_table(_numbered(roots, ["group"]), new_path(spark, "manifest"))))


def _with_paths(level: DataFrame, above: DataFrame, *kept: str) -> DataFrame:
    """The nodes of a level with their paths, from the paths of every second level above."""
    paths = above.select("tree", F.col("place").alias("block"), F.col("path").alias("onward"), "subroot")
    known = _subtrees(level, *kept).join(paths, ["tree", "block"])

    def step(nodes: Column, first: Column, i: Column) -> Column:
        """The siblings of the ``i``-th node in the run that begins at ``first``."""
        cut = lambda start, size: F.array_join(F.slice(nodes, start + 1, size), "")
        return F.struct(cut(first, i - first).alias("before"), cut(i + 1, first + RUN - 1 - i).alias("after"))

    def path(i: Column) -> Column:
        run = F.floor(i / RUN).cast("int")
        low = F.when(F.col("nodes") > 1, F.array(step(F.col("nodes_below"), run * RUN, i))).otherwise(F.array())
        high = F.when(F.col("nodes") > RUN, F.array(step(F.col("above"), F.lit(0), run))).otherwise(F.array())
        return F.concat(low.cast(_PATH), high.cast(_PATH), F.col("onward"))

    known = known.withColumn("nodes_below", F.col("below.node"))
    each = F.transform("below", lambda x, i: F.struct(x.alias("leaf"), path(i).alias("path")))
    return known.select("tree", "subroot", F.inline(each)).select("tree", "leaf.*", "path", "subroot")


def _proofs(levels: list[DataFrame], roots: DataFrame, *kept: str) -> DataFrame:
    """The lowest level with its paths, downwards from those of the roots."""
    spark = roots.sparkSession
    paths = roots
    for level in reversed(levels[1:-1]):
        paths = write_table(_with_paths(level, paths), new_path(spark, "manifest"))
    if len(levels) == 1:
        return levels[0].join(paths.drop("place"), "tree").select("tree", "place", "node", *kept, "path", "subroot")
    return _with_paths(levels[0], paths, *kept)


def proofs(manifest: Manifest) -> DataFrame:
    """For every row its key, digest (``node``), kept columns, group's root (``subroot``) and
    ``path``: the siblings on the way to the root of the whole dataset, one
    pair of texts for each level."""
    spark = manifest.levels[0].sparkSession
    none = F.lit(None).cast("string").alias("subroot")
    start = manifest.top[-1].select("tree", "place", F.array().cast(_PATH).alias("path"), none)
    roots = _proofs(manifest.top, start, "group").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("node").alias("subroot")
    )
    rows = _proofs(manifest.levels, write_table(roots, new_path(spark, "manifest")), "key", "kept")
    return rows.select("key", "node", "kept", "subroot", "path")
