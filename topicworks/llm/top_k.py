"""Exact top-k inner product search with norm and residual pruning (Li et al., FEXIPRO, 2017).

Candidates are scanned by descending norm, so a query terminates early once the product of the two
norms falls below its k-th best score. Until then, each inner product is bounded by the partial
product over the leading SVD directions plus the product of the residual norms (Cauchy-Schwarz).
The exact integer inner product is computed only for pairs that this upper bound cannot prune.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicworks.llm.arrays import concat_ranges
from topicworks.workers import add_package_to_worker_path

# Keep the fewest SVD directions that capture this fraction of a block's squared norm.
ENERGY_THRESHOLD = 0.8

_CHUNK_VECTORS = 256
_CHUNK_VALUES = 1 << 20
# Bounds are widened by this fraction of the norm product, far more than any rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Below this squared norm, no inner product or partial sum overflows a 64-bit integer.
_MAX_SQUARED_LENGTH = 9e18
_NO_SCORE = -np.iinfo(np.int64).max


def quantize(vector: Column, scale: int) -> Column:
    """Map components to floor(scale * x). Return null on null, non-finite or oversized values."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(
        squared_norm < _MAX_SQUARED_LENGTH, F.transform(scaled, lambda x: F.floor(x))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, *, block_values: int = 1 << 19
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and a `vector` from `quantize`; other columns are ignored. They are
    partitioned into blocks of about `block_values` components, and a task searches a block pair.

    Ties are broken by the smaller id, and self-matches are excluded. Rows with a null id or vector
    are dropped, and shorter vectors are zero-padded. Duplicate candidates are kept; queries are
    deduplicated by id, keeping the minimum vector. If either input is empty, so is the result.
    """
    query_df = (
        _select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidate_df = _select_valid_vectors(candidates)
    query_blocks, candidate_blocks = (
        _count_blocks(df, block_values) for df in (query_df, candidate_df)
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    def group_by_blocks(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        return (
            df.withColumn(block_col, F.pmod(F.hash("vec_id"), F.lit(num_blocks)))
            .withColumn(
                other_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
            )
            .groupBy("query_block", "candidate_block")
        )

    add_package_to_worker_path(queries.sparkSession)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_blocks(
            query_df, "query_block", query_blocks, "candidate_block", candidate_blocks
        )
        .cogroup(
            group_by_blocks(
                candidate_df,
                "candidate_block",
                candidate_blocks,
                "query_block",
                query_blocks,
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<bigint>").alias("vector")
    return df.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector).dropna()


def _count_blocks(df: DataFrame, block_values: int) -> int:
    num_values = df.agg(F.count("*") * F.max(F.size("vector") + 1)).first()[0]
    return math.ceil((num_values or 1) / block_values)


@dataclass(frozen=True)
class _Vectors:
    """A block's vectors, sorted by descending L2 norm (`lengths`)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, dim: int) -> "_Vectors":
        vectors = block["vector"].combine_chunks()
        values = np.zeros((len(block), dim), np.int64)
        indices = concat_ranges(
            np.arange(len(block)) * dim, vectors.value_lengths().to_numpy()
        )
        values.flat[indices] = vectors.flatten().to_numpy()
        ids = block["vec_id"].to_numpy()
        norms = np.linalg.norm(values, axis=1)
        order = np.lexsort((ids, -norms))
        return cls(ids[order], values[order], norms[order])

    def bounding(self, directions: np.ndarray) -> np.ndarray:
        """Return reduced vectors whose inner products are upper bounds on the exact ones."""
        projected = self.values @ directions.T
        residuals = np.linalg.norm(self.values - projected @ directions, axis=1)
        return np.column_stack(
            [projected, residuals, self.lengths * math.sqrt(_ROUNDING_TOLERANCE)]
        )


class _TopKBuffer:
    """The running top `k` scores and candidate ids for each query, in descending score order."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), _NO_SCORE)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.scores.shape[1]
        qualifies = scores >= self.scores[query_idx, -1]
        affected = np.unique(query_idx[qualifies])
        query_idx = np.concatenate([np.repeat(affected, k), query_idx[qualifies]])
        ids = np.concatenate([self.ids[affected].ravel(), ids[qualifies]])
        scores = np.concatenate([self.scores[affected].ravel(), scores[qualifies]])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected] = scores[top_idx], ids[top_idx]


def _principal_directions(values: np.ndarray) -> np.ndarray:
    _, singular_values, directions = np.linalg.svd(
        values.astype(float), full_matrices=False
    )
    energy = np.cumsum(singular_values**2)
    return directions[
        : np.searchsorted(energy, ENERGY_THRESHOLD * energy.max(initial=0)) + 1
    ]


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    blocks = query_block, candidate_block
    dim = max(
        pc.max(pc.list_value_length(block["vector"])).as_py() or 1 for block in blocks
    )
    queries, candidates = (_Vectors.of(block, dim) for block in blocks)
    directions = _principal_directions(candidates.values)
    query_bounds = queries.bounding(directions)
    candidate_bounds = candidates.bounding(directions)
    top_k = _TopKBuffer(len(queries.ids), k)

    for start in range(0, len(candidates.ids), _CHUNK_VECTORS):
        thresholds = top_k.scores[:, -1]
        norm_bounds = (
            queries.lengths * candidates.lengths[start] * (1 + _ROUNDING_TOLERANCE)
        )
        active = np.flatnonzero(norm_bounds >= thresholds)
        if not len(active):
            break
        upper_bounds = (
            query_bounds[active] @ candidate_bounds[start : start + _CHUNK_VECTORS].T
        )
        pairs = np.argwhere(upper_bounds >= thresholds[active, None])
        for chunk in np.array_split(pairs, len(pairs) * dim // _CHUNK_VALUES + 1):
            query_idx = active[chunk[:, 0]]
            cand_idx = start + chunk[:, 1]
            scores = np.einsum(
                "ij,ij->i", queries.values[query_idx], candidates.values[cand_idx]
            )
            not_self = queries.ids[query_idx] != candidates.ids[cand_idx]
            top_k.offer(
                query_idx[not_self],
                candidates.ids[cand_idx[not_self]],
                scores[not_self],
            )

    result_idx = np.nonzero(top_k.scores != _NO_SCORE)
    columns = (
        queries.ids[result_idx[0]],
        top_k.ids[result_idx],
        top_k.scores[result_idx],
    )
    return pa.table(columns, names=["query_id", "vec_id", "score"])
