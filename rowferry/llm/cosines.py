"""Top-k cosine similarity: approximate batch scoring, then exact reranking of the candidates."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf bigint"

# Well above the floating-point error that summation order can introduce in a cosine score.
_ROUNDING_TOLERANCE = 1e-9

_ROWS_PER_PRODUCT = 256
_RESCORE_BATCH_SIZE = 1 << 12
_MAX_CANDIDATES = 1 << 18


@dataclass(frozen=True)
class Vectors:
    """Same-dimension vectors, each scaled by a power of two to keep its squared norm finite."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Vectors:
        """Build from a non-empty table or batch with ``id`` and ``vector`` columns."""
        values = (
            pc.list_flatten(rows["vector"])
            .to_numpy()
            .astype(float)
            .reshape(len(rows), -1)
        )
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt(np.einsum("ij,ij->i", values, values))
        return cls(rows["id"].to_numpy(), values, norms, values / norms[:, None])


def find_top_k_matches(
    queries: Vectors,
    rows: pa.Table | pa.RecordBatch,
    probes: Iterable[tuple[np.ndarray, range]],
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` matches among the ``rows`` it probes, excluding self-matches.

    A probe pairs query indices with a row range and is scored by matrix multiplication. Rounding
    error varies between entries, so the top candidates are rescored to make equal vectors tie.
    """
    vectors = Vectors.of(rows)
    top_scores = np.full((len(queries.ids), k), -np.inf)
    candidates = [np.zeros((0, 2), np.int64)]
    n_new = 0
    for query_indices, row_range in probes:
        for start in row_range[::_ROWS_PER_PRODUCT]:
            block = slice(start, min(start + _ROWS_PER_PRODUCT, row_range.stop))
            approx_scores = (
                queries.directions[query_indices] @ vectors.directions[block].T
            )
            approx_scores[queries.ids[query_indices, None] == vectors.ids[block]] = (
                -np.inf
            )
            top_scores[query_indices] = np.partition(
                np.hstack([top_scores[query_indices], approx_scores]), -k
            )[:, -k:]
            query, row = np.nonzero(
                approx_scores > top_scores[query_indices, :1] - _ROUNDING_TOLERANCE
            )
            candidates.append(np.column_stack([query_indices[query], start + row]))
            n_new += len(row)
            if n_new > _MAX_CANDIDATES:
                candidates = [
                    _rerank_candidates(queries, vectors, np.vstack(candidates), k)[0]
                ]
                n_new = 0
    pairs, scores = _rerank_candidates(queries, vectors, np.vstack(candidates), k)
    query, row = pairs.T
    columns = [queries.ids[query], vectors.ids[row], scores, rows["leaf"].take(row)]
    return pa.table(columns, MATCH_SCHEMA.split()[::2])


def _rerank_candidates(
    queries: Vectors, vectors: Vectors, pairs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` (query, row) index pairs for each query, with their exact scores."""
    scores = np.zeros(len(pairs))
    for start in range(0, len(pairs), _RESCORE_BATCH_SIZE):
        query, row = pairs[start : start + _RESCORE_BATCH_SIZE].T
        dot_products = np.einsum("ij,ij->i", queries.values[query], vectors.values[row])
        norm_products = queries.lengths[query] * vectors.lengths[row]
        scores[start : start + len(row)] = dot_products / norm_products
    order = np.lexsort((vectors.ids[pairs[:, 1]], -scores, pairs[:, 0]))
    query_indices = pairs[order, 0]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < k
    ]
    return pairs[top_k], scores[top_k]
