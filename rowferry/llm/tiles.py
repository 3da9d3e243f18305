"""Pairwise document comparison within a tile: a part of an LSH bucket that fits in one task.

Each row holds the tile's ``band`` and a document's ``node``, ``bands``, ``sketch``, current
``component`` and ``side``. Documents on side 0 are compared with all others; the rest only with the
opposite side. A pair is skipped if it is already connected or collides in an earlier band, in which
case that band's bucket handles it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowferry.llm.odd_sketches import Likeness, Signatures
from rowferry.llm.rows import map_groups
from rowferry.llm.words import sizes_to_offsets, text_chunks


@dataclass(frozen=True)
class _Tile:
    rows: slice
    band: int
    sides: np.ndarray
    components: np.ndarray
    signatures: Signatures

    def partners(self, row: int, likeness: Likeness) -> np.ndarray:
        """Return earlier rows that pass the sketch filter, by descending estimated similarity."""
        bands, sketches = self.signatures
        is_eligible = self.components[:row] != self.components[row]
        if self.sides[row]:
            is_eligible &= self.sides[:row] != self.sides[row]
        candidates = np.flatnonzero(is_eligible)
        estimates = likeness.estimate(sketches[candidates], sketches[row])
        is_similar = estimates >= likeness.least_estimate
        candidates = candidates[is_similar][np.argsort(-estimates[is_similar])]
        return candidates[
            ~(bands[candidates, : self.band] == bands[row, : self.band]).any(axis=1)
        ]


def screen(tiles: DataFrame, likeness: Likeness) -> DataFrame:
    """Keep rows that have at least one candidate match in their tile, based on the sketches."""

    def filter_candidates(table: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(table), bool)
        for tile in _iter_tiles(table):
            for row in range(1, len(tile.sides)):
                candidates = tile.partners(row, likeness)
                has_candidate[tile.rows][candidates] = True
                has_candidate[tile.rows][row] = len(candidates) > 0
        return table.filter(has_candidate)

    return map_groups(
        tiles, "tile", "node", filter_candidates, tiles.schema.simpleString()
    )


def confirm(tiles: DataFrame, likeness: Likeness) -> DataFrame:
    """Verify candidates on their full shingle sets and return edges between matching components.

    Requires a ``text`` column. A tile yields fewer edges than it has documents, regardless of how
    many pairs match.
    """

    def build_edges(table: pa.Table) -> pa.Table:
        chunks = [
            likeness.shingle_sets(texts) for texts in text_chunks(table["text"].chunks)
        ]
        shingle_sets = [chunk[i] for chunk in chunks for i in range(len(chunk.sizes))]
        merged = [
            _merge_components(tile, shingle_sets[tile.rows], likeness)
            for tile in _iter_tiles(table)
        ]
        old_ids = table["component"].to_numpy()
        new_ids = np.concatenate(merged)
        return pa.table({"high": old_ids, "low": new_ids}).filter(old_ids != new_ids)

    return map_groups(tiles, "tile", "node", build_edges, "high bigint, low bigint")


def _merge_components(
    tile: _Tile, shingle_sets: list[np.ndarray], likeness: Likeness
) -> np.ndarray:
    """Assign each row the smallest component id it is connected to within the tile."""
    components = tile.components
    sizes = np.array(list(map(len, shingle_sets)))
    # A pair's overlap is bounded by each set's overlap with the union of all the other sets.
    _, shingle_ids, doc_freqs = np.unique(
        np.hstack(shingle_sets), return_inverse=True, return_counts=True
    )
    n_shared = np.add.reduceat(doc_freqs[shingle_ids] > 1, sizes_to_offsets(sizes)[:-1])
    for row in np.flatnonzero(likeness.suffices(n_shared, n_shared + sizes)).tolist():
        candidates = tile.partners(row, likeness)
        max_overlap = np.minimum(n_shared[candidates], n_shared[row])
        for other in candidates[
            likeness.suffices(max_overlap, sizes[candidates] + sizes[row])
        ].tolist():
            low, high = sorted((components[row], components[other]))
            if low != high and likeness.links(shingle_sets[row], shingle_sets[other]):
                components[components == high] = low
    return components


def _iter_tiles(table: pa.Table) -> Iterator[_Tile]:
    names = ("tile", "band", "side", "component")
    keys, bands, sides, components = (table[name].to_numpy() for name in names)
    signatures = Signatures(_to_matrix(table["bands"]), _to_matrix(table["sketch"]))
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    for rows in starmap(slice, pairwise([0, *boundaries.tolist(), len(keys)])):
        tile_signatures = Signatures(signatures.bands[rows], signatures.sketches[rows])
        yield _Tile(
            rows,
            bands[rows.start],
            sides[rows],
            components[rows].copy(),
            tile_signatures,
        )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)
