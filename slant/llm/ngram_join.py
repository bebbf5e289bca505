"""Find documents that share most of their word 5-grams.

Each run picks a few random 5-grams of every document as its paths, about one
and a quarter per document; similar documents likely pick a common one.
Documents on one path form a bucket, and large buckets are split again by
further 5-grams that their members pick.  Within small buckets members are
compared, and independent runs are repeated until a similar pair shares a
bucket almost surely.  What looks similar is then verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slant.llm.components import components
from slant.llm.marks import marked
from slant.llm.textbytes import mix, plain_text, shingles, text_slices, words
from slant.session import new_path, write_table

#: Words in a gram, and the least Jaccard similarity of two documents' grams.
GRAM, THRESHOLD = 5, 0.8
#: Runs.  A pair at the threshold shares a path in one with probability 0.67,
#: and after one further split with 0.5, so in some run with over 0.9999.
RUNS = 14
#: Larger buckets are split again, at most DEPTH times.
BUCKET, DEPTH = 256, 3
#: Documents compared in one task; a larger group is compared block by block.
BLOCK = 1_000
#: Share of common paths that makes a pair worth verifying, well below what
#: chance leaves to pairs at the threshold.
ALIKE = 0.45


def gram_sets(
    data: np.ndarray, at: np.ndarray, size: int = GRAM
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of each text in a row, sorted, and where each text's begin."""
    _, _, hashes, first = words(data, at)
    grams, begin = shingles(hashes, first, size)
    text = np.repeat(np.arange(at.size - 1), np.diff(begin))
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.append(True, (np.diff(grams) != 0) | (np.diff(text) != 0))[: grams.size]
    return grams[new], np.searchsorted(text[new], np.arange(at.size))


def _lists(values: np.ndarray, of: np.ndarray, count: int) -> pa.Array:
    begin = np.searchsorted(of, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(begin), pa.array(values.view(np.int64)))


def _picked(docs: DataFrame, threshold: float) -> DataFrame:
    """Size and checksums of each document's set, and its paths at each depth.

    A path's last byte is the number of its run.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, "text"):
            grams, begin = gram_sets(data, at)
            size = np.diff(begin)
            text = np.repeat(np.arange(size.size), size)
            total = lambda x: np.diff(np.append(np.uint64(0), np.cumsum(x))[begin]).view(np.int64)
            # The chance of a gram to be picked, as a bound on 32 bits of its hash.
            bound = (2**32 / np.maximum(threshold * size, 1)).astype(np.uint64)[text]
            paths = []
            for depth in range(DEPTH):
                found, of = [], []
                for run in range(RUNS):
                    seed = np.uint64(0x51ED270B7A2C1F35 * (1 + depth * RUNS + run) % 2**64)
                    draw = (grams ^ seed) * np.uint64(0xD6E8FEB86659FD93)
                    pick = np.flatnonzero(draw >> np.uint64(32) < bound)
                    found.append(grams[pick] & ~np.uint64(255) | np.uint64(run))
                    of.append(text[pick])
                order = np.argsort(np.concatenate(of), kind="stable")
                paths.append(_lists(np.concatenate(found)[order], np.concatenate(of)[order], size.size))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(size), pa.array(total(grams)), pa.array(total(mix(grams))), *paths],
                names=["doc", "size", "sum", "check", "path1", "path2", "path3"],
            )

    return docs.mapInArrow(
        each,
        "doc long, size long, sum long, check long, path1 array<long>, path2 array<long>, path3 array<long>",
    )


def _with_count(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` occurs more than once, with the ``count``."""
    counts = rows.groupBy(key).count().where("count > 1")
    return rows.join(counts, key)


def _buckets(texts: DataFrame) -> DataFrame:
    """(bucket, count, doc, path1) of documents that share paths with others."""
    spark = texts.sparkSession
    paths = texts.select("doc", F.explode("path1").alias("bucket"))
    shared = write_table(_with_count(paths, "bucket"), new_path(spark, "paths"))
    # A document similar to another shares most of its paths; few do, and only
    # those take all their paths along.
    held = shared.groupBy("doc").agg(F.count("*").alias("held"))
    likely = texts.join(held, "doc").where(F.col("held") >= ALIKE * F.size("path1"))
    likely = write_table(likely.select("doc", "path1", "path2", "path3"), new_path(spark, "paths"))
    small = F.col("count") <= BUCKET
    leaves = shared.where(small).join(likely.select("doc", "path1"), "doc").select("bucket", "count", "doc", "path1")
    rows = shared.where(~small).select("doc", "bucket", "count")
    for depth in range(2, DEPTH + 1):
        run = F.col("bucket").bitwiseAND(255)
        further = F.filter(f"path{depth}", lambda p: p.bitwiseAND(255) == run)
        split = rows.where(~small).join(likely.select("doc", f"path{depth}"), "doc")
        bucket = F.xxhash64("bucket", "next").bitwiseAND(~255).bitwiseOR(run)
        split = split.withColumn("next", F.explode(further)).select("doc", bucket.alias("bucket"))
        rows = write_table(_with_count(split, "bucket"), new_path(spark, "paths"))
        done = rows if depth == DEPTH else rows.where(small)
        leaves = leaves.unionAll(
            done.join(likely.select("doc", "path1"), "doc").select("bucket", "count", "doc", "path1")
        )
    return leaves


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Deal the members of each ``group`` of ``count`` to tasks so that each
    pair meets in one: a group of several blocks gets a task for each pair of
    blocks.  Adds ``task`` and the member's ``own`` block."""
    blocks = F.ceil(F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("doc"), blocks)
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return rows.withColumn(
        "task", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    ).drop("other", "count")


def _compare(rows: DataFrame, schema: str, solve: Callable[[pa.Table], list[np.ndarray]]) -> DataFrame:
    """Apply ``solve`` to the rows of each ``task``, many of them in one Python call."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def solved(table: pa.Table, last: bool) -> tuple[pa.RecordBatch | None, pa.Table]:
            task = table.column("task").to_numpy()
            border = np.append(np.flatnonzero(np.diff(task)) + 1, table.num_rows if last else [])
            border = border.astype(np.int64)
            found, begin = [], 0
            for end in border.tolist():
                if end - begin > 1:
                    found.append(solve(table.slice(begin, end - begin)))
                begin = end
            columns = [np.concatenate(c) for c in zip(*found)]
            out = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names) if found else None
            return out, table.slice(begin)

        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            held.append(batch)
            out, rest = solved(pa.Table.from_batches(held), False)
            held = rest.combine_chunks().to_batches()
            if out is not None:
                yield out
        if held:
            out, _ = solved(pa.Table.from_batches(held), True)
            if out is not None:
                yield out

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(each, schema)


def _common(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """How many elements each two lists have in common, and the lists' lengths."""
    lists = lists.combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy()
    if size.size == 2:
        both = np.intersect1d(values[: size[0]], values[size[0] :], assume_unique=True).size
        return np.array([[size[0], both], [both, size[1]]]), size
    of = np.repeat(np.arange(size.size), size)
    _, code, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count[code] > 1
    column, code = np.unique(code[shared], return_inverse=True)
    of = of[shared]
    common = np.zeros((size.size, size.size), dtype=np.float32)
    width = 4096
    order = np.argsort(code, kind="stable")
    code, of = code[order], of[order]
    for begin in range(0, column.size, width):
        a, b = np.searchsorted(code, [begin, begin + width])
        held = np.zeros((size.size, min(width, column.size - begin)), dtype=np.float32)
        held[of[a:b], code[a:b] - begin] = 1
        common += held @ held.T
    return common.astype(np.int64), size


def _smallest_linked(linked: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The smallest document that each one is linked with over others."""
    name = doc.copy()
    while True:
        near = np.where(linked, name[None, :], np.iinfo(np.int64).max).min(axis=1)
        near = np.minimum(name, near)
        if (near == name).all():
            return name
        name = near


def _alike(table: pa.Table) -> list[np.ndarray]:
    """Links (a, b) that join the members with many common paths."""
    common, size = _common(table.column("path1"))
    doc = table.column("doc").to_numpy()
    linked = common >= ALIKE * np.maximum(size[:, None], size[None, :])
    name = _smallest_linked(linked, doc)
    return [doc[name != doc], name[name != doc]]


def _similar(threshold: float) -> Callable[[pa.Table], list[np.ndarray]]:
    def solve(table: pa.Table) -> list[np.ndarray]:
        common, size = _common(table.column("grams"))
        doc, own = table.column("doc").to_numpy(), table.column("own").to_numpy()
        linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-9
        np.fill_diagonal(linked, False)
        name = _smallest_linked(linked, doc)
        if own.min() < own.max():  # pairs within a block are counted in its own task
            linked &= own[:, None] != own[None, :]
        links = linked @ table.column("copies").to_numpy()
        return [doc, links, name]

    return solve


def similar_documents(
    docs: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, class_id, n_links) of every document.

    ``n_links`` counts the other documents whose sets of word 5-grams have a
    Jaccard similarity of at least ``threshold``; ``class_id`` is the smallest
    key among all that such links join.  Texts of fewer words are one gram;
    texts without words, null ones too, are alone.  Keys must be whole
    numbers; rows that repeat a key count as one document.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).cast("long").alias("doc"), plain_text(F.col(text)).alias("text"))
    picked = write_table(_picked(source, threshold), new_path(spark, "grams"))
    same = ["size", "sum", "check"]
    groups = picked.where("size > 0").groupBy(*same).agg(
        F.min("doc").alias("first"), F.count_distinct("doc").alias("copies")
    )
    groups = write_table(groups, new_path(spark, "grams"))
    firsts = groups.select(F.col("first").alias("doc"), "copies")
    texts = picked.join(firsts, "doc").dropDuplicates(["doc"])
    alike = _compare(
        _in_blocks(_buckets(texts), "bucket").select("task", "doc", "path1"), "a long, b long", _alike
    )
    near = components(alike)
    sizes = near.groupBy("component").count()
    members = near.join(sizes, "component").join(firsts, near["node"] == firsts["doc"])
    members = write_table(
        members.select("doc", "component", "count", "copies"), new_path(spark, "alike")
    )
    sets = _gram_lists(marked(source, members, "doc").join(members, "doc"))
    checked = _compare(_in_blocks(sets, "component"), "doc long, links long, name long", _similar(threshold))
    checked = write_table(checked, new_path(spark, "similar"))
    classes = components(checked.select(F.col("doc").alias("a"), F.col("name").alias("b")))
    links = checked.groupBy("doc").agg(F.sum("links").alias("links"))
    known = (
        groups.join(links, groups["first"] == links["doc"], "left")
        .join(classes, groups["first"] == classes["node"], "left")
        .select(
            *same,
            F.coalesce("component", "first").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return (
        picked.select("doc", *same)
        .join(known, same, "left")
        .select(F.col("doc").alias(key), F.coalesce("class_id", "doc").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def _gram_lists(members: DataFrame) -> DataFrame:
    """The whole sets of ``members``, in place of their texts."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in text_slices(batches, "text"):
            grams, begin = gram_sets(data, at)
            lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(grams.view(np.int64)))
            kept = [rows.column(c) for c in ("doc", "component", "count", "copies")]
            yield pa.RecordBatch.from_arrays([*kept, lists], names=["doc", "component", "count", "copies", "grams"])

    schema = "doc long, component long, count long, copies long, grams array<long>"
    return members.dropDuplicates(["doc"]).mapInArrow(each, schema)
