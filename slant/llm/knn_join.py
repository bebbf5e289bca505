"""For each query vector, find the vectors with the highest inner products.

Vectors are grouped by the nearest of a few pivots (a Voronoi partition).  The
summary of each group holds how far its vectors are from the pivot and those
nearest to it.  The summaries tell which score a query reaches at least, and
which score the vectors of a group reach at most, so each query goes only to
the groups that may hold a match.  Vectors move once, and the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slant.session import new_path, write_table

#: Pivots, each with its group of vectors.
PIVOTS = 32
#: Vectors and queries that one task compares; larger groups are split.
VECTORS_AT_ONCE, QUERIES_AT_ONCE = 50_000, 20_000


def _matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1).astype(dtype)


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=-1))


def _usable(rows: DataFrame) -> DataFrame:
    filled = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    longs = F.transform("vector", lambda x: x.cast("long"))
    return rows.where(F.col("id").isNotNull() & filled).select(F.col("id").cast("long"), longs.alias("vector"))


def best_products(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query_id, vec_id, score) of the ``k`` best of ``vectors`` for each query."""
    # Doubles are much faster, and exact while no score is beyond 2^53.
    most = _lengths(queries.astype(np.float64)).max(initial=0) * _lengths(vectors.astype(np.float64)).max(initial=0)
    dtype = np.float64 if most < 2**52 else np.int64
    queries, vectors = queries.astype(dtype), vectors.astype(dtype).T
    found = []
    for begin in range(0, len(query_ids), 128):
        scores = queries[begin : begin + 128] @ vectors
        for own, score in zip(query_ids[begin : begin + 128], scores):
            others = np.flatnonzero(ids != own)
            score = score[others]
            if score.size > k:
                near = np.flatnonzero(score >= np.partition(score, -k)[-k])
                others, score = others[near], score[near]
            order = np.lexsort((ids[others], -score))[:k]
            found.append((np.full(order.size, own), ids[others[order]], score[order].astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best vectors.

    Both inputs have columns id (a whole number) and vector (an array of whole
    numbers).  The score is the inner product; ties go to the smaller id.  A
    vector is no match for the query of its own id.  Null ids, and vectors that
    are null, empty or hold a null, take no part; all others must have one
    length, or a ValueError tells which there are.  A repeated query counts
    once, while equal vectors each count.
    """
    spark = vectors.sparkSession
    vectors, queries = _usable(vectors), _usable(queries).distinct()
    size = F.size("vector")
    # The square of a length fits into a long, and so does each score, or this fails.
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)
    ranges = [rows.agg(F.min(size), F.max(size), F.count("*"), F.max(square)).first() for rows in (vectors, queries)]
    sizes = {n for r in ranges for n in r[:2] if n is not None}
    if len(sizes) > 1:
        raise ValueError(f"vectors must have one length, not {min(sizes)} to {max(sizes)}")
    if not ranges[0][2] or not ranges[1][2]:
        return spark.range(0).selectExpr("id query_id", "int(id) rank", "id vec_id", "id score")
    chosen = vectors.orderBy(F.xxhash64("id", F.lit(3)), "id", "vector").limit(PIVOTS).collect()
    pivots = np.array([r.vector for r in chosen], dtype=np.float64)

    @F.arrow_udf("struct<near:int,distance:double>")
    def nearest_pivot(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        near = ((pivots * pivots).sum(axis=1) - 2 * x @ pivots.T).argmin(axis=1)
        columns = [pa.array(near.astype(np.int32)), pa.array(_lengths(x - pivots[near]))]
        return pa.StructArray.from_arrays(columns, names=["near", "distance"])

    held = vectors.select("id", "vector", nearest_pivot("vector").alias("pivot"))
    held = held.select("id", "vector", "pivot.*", F.monotonically_increasing_id().alias("row"))
    held = write_table(held, new_path(spark, "knn"))

    # The summaries: a row for each pivot, and k + 1 vectors for each.
    share = min(VECTORS_AT_ONCE, 1 + ranges[0][2] // PIVOTS)
    groups = held.groupBy("near").agg(F.max("distance"), F.count("*")).orderBy("near").collect()
    near, radius, count = (np.array(c) for c in zip(*groups))
    pieces = 1 + (count - 1) // share  # a group beyond an even share is split
    first = np.cumsum(pieces) - pieces
    by_distance = Window.partitionBy("near").orderBy("distance", "row")
    inner = held.withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= k + 1)
    inner = inner.select("id", "vector").collect()
    inner_ids, inner = np.array([r.id for r in inner]), np.array([r.vector for r in inner], dtype=np.float64)

    @F.arrow_udf("array<int>")
    def blocks(ids: pa.Array, column: pa.Array) -> pa.Array:
        x = _matrix(column)
        known = np.where(ids.to_numpy()[:, None] == inner_ids, -np.inf, x @ inner.T)
        least = np.partition(known, -k, axis=1)[:, -k] if inner_ids.size >= k else np.full(len(x), -np.inf)
        # No vector has a higher product than its pivot by more than this.
        more = _lengths(x)[:, None] * radius
        product = x @ pivots[near].T
        slack = 1e-9 * (1 + abs(product) + more)
        wanted = product + more + slack >= least[:, None]
        return pa.array(
            [np.concatenate([np.arange(f, f + n) for f, n in zip(first[w], pieces[w])]) for w in wanted],
            pa.list_(pa.int32()),
        )

    parts = 1 + ranges[1][2] // QUERIES_AT_ONCE
    asking = queries.select(
        F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), F.explode(blocks("id", "vector")).alias("block"), "id", "vector"
    )
    numbers = [F.element_at(F.array(*(F.lit(int(x)) for x in column)), F.col("group")) for column in (first, pieces)]
    group = F.array_position(F.array(*(F.lit(int(x)) for x in near)), F.col("near")).cast("int")
    sent = held.withColumn("group", group).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
        (numbers[0] + F.pmod(F.xxhash64("row"), numbers[1])).cast("int").alias("block"),
        "id",
        "vector",
    )

    def best(asks: pa.Table, has: pa.Table) -> pa.Table:
        if not asks.num_rows or not has.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])
        sides = (x for t in (asks, has) for x in (t.column("id").to_numpy(), _matrix(t.column("vector"), np.int64)))
        return pa.table(list(best_products(*sides, k)), names=["query_id", "vec_id", "score"])

    key = ["part", "block"]
    local = asking.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(best, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        local.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
