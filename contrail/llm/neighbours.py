"""Approximate nearest neighbours by inner product: a forest of sorted hash strings.

Every tree gives each vector a string of ``HASH_BITS`` signs of random
projections and keeps the strings sorted.  A query descends every tree to the
longest prefix it shares with any vector, then all trees ascend together, one
bit at a time, until the vectors below the reached nodes number at least
``candidates``.  Those are ranked by their exact inner product.

Vectors are indexed in blocks of about ``block_rows``, one forest per block,
and the queries visit every block, themselves in blocks; the best of all
blocks are merged.  A group of equal vectors, however large, is spread over
the blocks by id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 24
TREES = 24
CANDIDATES = 10_000
BLOCK_ROWS = 16_384


def _codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The hash string of every vector as an integer, highest bit first."""
    bits = vectors @ planes > 0
    return bits @ (1 << np.arange(planes.shape[1] - 1, -1, -1, dtype=np.int64))


class PrefixForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = HASH_BITS):
        # One more component makes all lengths equal, so a larger inner
        # product always is a smaller angle.
        norms = np.sqrt((vectors**2).sum(1))
        longest = norms.max()
        lifted = np.column_stack((vectors, np.sqrt(np.maximum(longest**2 - norms**2, 0))))
        rng = np.random.Generator(np.random.PCG64(31))
        self.bits = bits
        self.planes = [rng.normal(size=(lifted.shape[1], bits)) for _ in range(trees)]
        codes = [_codes(lifted, p) for p in self.planes]
        self.order = [np.argsort(c, kind="stable") for c in codes]
        self.sorted = [c[o] for c, o in zip(codes, self.order)]

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Row numbers of at least ``wanted`` tree entries (or all rows) per query."""
        lifted = np.column_stack((queries, np.zeros(len(queries))))
        codes = [_codes(lifted, p) for p in self.planes]
        low = np.zeros((len(codes), len(queries)), np.int64)
        high = np.zeros_like(low)
        climbing = np.ones(len(queries), bool)
        for cut in range(self.bits + 1):  # bits given up so far
            for tree, code in enumerate(codes):
                node = code[climbing] >> cut << cut
                low[tree, climbing] = np.searchsorted(self.sorted[tree], node)
                high[tree, climbing] = np.searchsorted(self.sorted[tree], node + (1 << cut))
            climbing &= (high - low).sum(0) < wanted
            if not climbing.any():
                break
        found = []
        for q in range(len(queries)):
            reached = np.zeros(len(self.order[0]), bool)
            for order, a, b in zip(self.order, low[:, q], high[:, q]):
                reached[order[a:b]] = True
            found.append(np.flatnonzero(reached))
        return found


def _search_block(neighbours: int, wanted: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        asked = cell["is_query"].to_numpy()
        ids = cell["id"].to_numpy()
        vectors = np.stack(cell["vector"].to_numpy()).astype(np.float64)
        point_ids, points = ids[~asked], vectors[~asked]
        found = []
        if len(points) and asked.any():
            forest = PrefixForest(points)
            for query, vector, rows in zip(ids[asked], vectors[asked], forest.candidates(vectors[asked], wanted)):
                rows = rows[point_ids[rows] != query]
                score = (points[rows] * vector).sum(1)
                if len(rows) > neighbours:  # keep everything tied with the last place
                    near = score >= np.partition(score, -neighbours)[-neighbours]
                    rows, score = rows[near], score[near]
                best = np.lexsort((point_ids[rows], -score))[:neighbours]
                found.append(pd.DataFrame({"query": query, "id": point_ids[rows][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "score": []})

    return run


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    neighbours: int = 20,
    candidates: int = CANDIDATES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``neighbours`` nearest other rows of every row where ``is_query`` holds.

    Returns query_id, rank (from 1), the id column and score, the inner
    product in double precision; ties go to the smaller id.  A query with
    fewer candidates gets them all.  Rows whose id or vector is NULL, whose
    vector is empty or all zeros, or holds a NULL or a non-finite component
    take no part; vectors are only compared with those of equal length.
    """
    usable = F.col("vector").isNotNull() & F.col("id").isNotNull() & F.exists("vector", lambda v: v != 0)
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (
        vectors.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asked"),
        )
        .where(usable & finite)
        .withColumn("size", F.size("vector"))
    )
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asked").alias("q")).first()
    point_blocks, query_blocks = (max(1, -(-n // block_rows)) for n in (total["n"], total["q"]))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    points = rows.select("id", "vector", "size", F.lit(False).alias("is_query"), own(point_blocks).alias("p"), every(query_blocks).alias("q"))
    queries = rows.where("asked").select(
        "id", "vector", "size", F.lit(True).alias("is_query"), every(point_blocks).alias("p"), own(query_blocks).alias("q")
    )
    found = (
        points.unionByName(queries)
        .groupBy("size", "p", "q")
        .applyInPandas(_search_block(neighbours, candidates), "query long, id long, score double")
    )
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (
        found.withColumn("rank", place)
        .where(F.col("rank") <= neighbours)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")
    )
