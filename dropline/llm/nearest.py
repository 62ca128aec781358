"""Nearest neighbours by inner product from randomly rotated one-bit codes.

A vector is rotated into a longer space by a fixed random matrix with orthonormal columns and kept
as the signs of its coordinates, with two numbers: its length, and how well the signs point along
it.  Signs and numbers estimate inner products with a known error, so only candidates whose upper
bound reaches the k-th best lower bound are compared exactly.  Queries and candidates meet in
blocks; every candidate is looked at, and each pair of blocks can be a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits per dimension of a code; more bits give tighter bounds.
EXPANSION = 4
#: Standard errors between an estimate and its bounds.
SIGMAS = 4.0
#: Vectors in a block of candidates and in a block of queries.
CANDIDATES, QUERIES = 8192, 1024
#: Parts of the search that run side by side, where there are as many pairs of blocks.
PARTS = 64


@lru_cache(maxsize=4)
def rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """A random ``[dimensions, bits]`` matrix that keeps lengths and inner products."""
    bits = -(-dimensions * EXPANSION // 8) * 8
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, dimensions)))
    return np.ascontiguousarray((q * np.sign(np.diag(r))).T)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and the cosines between the rotated vectors and their signs."""
    turned = vectors @ rotation(vectors.shape[1])
    length = np.linalg.norm(vectors, axis=1)
    cosine = np.abs(turned).sum(axis=1) / (np.sqrt(turned.shape[1]) * length)
    return np.packbits(turned > 0, axis=1), length, cosine


def bounds(queries: np.ndarray, codes: np.ndarray, length: np.ndarray, cosine: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products ``[query, candidate]`` and their largest likely error."""
    turned = (queries @ rotation(queries.shape[1])).astype(np.float32)
    bits = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32)
    sums = 2 * (turned @ signs.T) - turned.sum(axis=1, keepdims=True)
    estimate = sums * (length / (cosine * np.sqrt(bits))).astype(np.float32)
    spread = length * np.sqrt(np.maximum(1 - cosine ** 2, 0)) / (cosine * np.sqrt(bits - 1))
    return estimate, SIGMAS * np.linalg.norm(queries, axis=1)[:, None].astype(np.float32) * spread.astype(np.float32)


def _blocks(size: int):
    """Packs usable vectors into rows of at most ``size``: ids, doubles, codes and scalars."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        vectors: list[np.ndarray] = []

        def packed(n: int) -> pa.RecordBatch:
            block = np.array(vectors[:n])
            codes, length, cosine = encode(block)
            row = [np.array(ids[:n], np.int64), block, codes, length, cosine]
            del ids[:n], vectors[:n]
            return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in row],
                                              names=["ids", "vectors", "codes", "lengths", "cosines"])

        for batch in batches:
            for i, v in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist(), strict=True):
                vector = np.array(v, np.float64)
                if np.isfinite(vector).all() and vector.any():
                    ids.append(i)
                    vectors.append(vector)
                if len(ids) == size:
                    yield packed(size)
        if ids:
            yield packed(len(ids))
    return run


_BLOCK = "ids binary, vectors binary, codes binary, lengths binary, cosines binary"


def _search(k: int):
    """The best ``k`` of every candidate block for every query of a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_buffer() for c in batch.schema.names }
                q_ids, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                queries = np.frombuffer(row["q_vectors"]).reshape(len(q_ids), -1)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                codes = np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1)
                length, cosine = np.frombuffer(row["lengths"]), np.frombuffer(row["cosines"])
                rounding = 4 * vectors.shape[1] * np.finfo(np.float64).eps * length.max()
                found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
                for at in range(0, len(q_ids), 256):
                    estimate, error = bounds(queries[at:at + 256], codes, length, cosine)
                    for j, query in enumerate(queries[at:at + 256]):
                        own = q_ids[at + j]
                        low = np.where(ids == own, -np.inf, estimate[j] - error[j])
                        worst = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                        near = np.flatnonzero((estimate[j] + error[j] >= worst) & (ids != own))
                        if len(near) > k:
                            rough = vectors[near] @ query
                            near = near[rough >= np.partition(rough, -k)[-k] - rounding * np.linalg.norm(query)]
                        # One sum per row in a fixed order, so equal vectors get equal scores in any block.
                        exact = np.multiply(vectors[near], query).sum(axis=1)
                        best = np.lexsort((ids[near], -exact))[:k]
                        found.append((np.full(len(best), own), ids[near][best], exact[best]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                     names=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner products per query.

    Scores are exact, in double precision; ties go to the smaller id, and a query never finds its
    own id.  Vectors that are null, zero or hold a null or a value that isn't finite take no part,
    nor do null ids.  All vectors must have the same dimensions.  With fewer than ``k`` candidates
    all are returned.  Query rows that share an id are one query, with the least of their vectors; repeated
    candidate rows are candidates each.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where(
            "id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")

    rows, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    n, m = rows.count(), asked.count()
    shares, blocks = max(1, -(-n // CANDIDATES)), max(1, -(-m // QUERIES))
    parts = min(blocks, -(-PARTS // shares))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # The queries, which are fewer, go to every share; candidates are only copied while there are few shares.
    candidates = (rows.repartition(shares).mapInArrow(_blocks(CANDIDATES), _BLOCK)
                  .withColumn("share", F.spark_partition_id()).withColumn("part", every(parts)))
    asking = (asked.repartition(blocks).mapInArrow(_blocks(QUERIES), _BLOCK)
              .select(F.pmod(F.spark_partition_id(), F.lit(parts)).alias("part"),
                      F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
              .withColumn("share", every(shares)))
    # Spark can't foresee how large the copied blocks are, and would broadcast them through the driver.
    found = (asking.hint("merge").join(candidates, ["share", "part"]).drop("share", "part")
             .mapInArrow(_search(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
