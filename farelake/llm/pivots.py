"""Link near-duplicate 64-bit fingerprints by Hamming distance, using pivot-based filtering.

By the triangle inequality, if two fingerprints are within ``r`` bits, their distances to any reference fingerprint,
or *pivot*, differ by at most ``r``. A candidate pair is therefore pruned if its rows in the pivot distance table differ
by more than ``r`` in any column, and exact Hamming distances are computed only for the remaining pairs.

The table also provides blocking keys. Pivots come in pairs that differ only within one band of bits, so the delta
between a fingerprint's distances to the two depends only on that band. Near-duplicates differ in at most ``r`` bands
and have equal deltas in all others. A *cell* groups rows with equal deltas in one combination of bands, so every
near-duplicate pair shares at least one cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from farelake.llm.components import merge_local_components
from farelake.llm.frames import materialize_as_parquet
from farelake.llm.words import to_list_array
from farelake.operators.joins import materialize_for_join

BITS = 64
MAX_DISTANCE = 8
PART_ROWS = 1024

_TWINS_PER_BAND = 8
_PIVOT_BATCH_SIZE = 16


@dataclass(frozen=True)
class Pivots:
    """Reference fingerprints indexed by band, pair and member, with a hash factor for each pair's distance delta."""

    fingerprints: np.ndarray
    factors: np.ndarray
    max_distance: int

    @classmethod
    def draw(
        cls, max_distance: int, bands_per_cell: int, band_shift: int = 0
    ) -> Pivots:
        """Generate random pivots deterministically from a fixed seed.

        Bits are assigned to bands round-robin, with each round starting ``band_shift`` bands after the previous one.
        """
        rng = np.random.default_rng(0)
        num_bands = max_distance + bands_per_cell
        masks = np.zeros(num_bands, np.uint64)
        for bit in range(BITS):
            masks[(bit + bit // num_bands * band_shift) % num_bands] |= np.uint64(
                1 << bit
            )
        base_pivots, flips, factors = rng.integers(
            2**BITS, size=(3, num_bands, _TWINS_PER_BAND), dtype=np.uint64
        )
        return cls(
            np.stack([base_pivots, base_pivots ^ (flips & masks[:, None])], axis=-1),
            factors,
            max_distance,
        )

    @property
    def choices(self) -> list[tuple[int, ...]]:
        """The band combinations on which near-duplicates may match. A fingerprint has one cell per combination."""
        return list(
            combinations(
                range(len(self.factors)), len(self.factors) - self.max_distance
            )
        )

    def table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from each fingerprint to each pivot."""
        return np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ self.fingerprints.ravel()
        ).view(np.int8)

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's cell keys, one hash per band combination."""
        distances = self.table(fingerprints).reshape(-1, *self.fingerprints.shape)
        deltas = (distances[..., 0] - distances[..., 1] + BITS).astype(np.uint64)
        band_hashes = (deltas * self.factors).sum(axis=2)
        return band_hashes[:, self.choices].sum(axis=2).view(np.int64)

    def survivors(
        self, distances: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate row pairs whose distances to every pivot differ by at most ``max_distance``."""
        for start in range(0, distances.shape[1], _PIVOT_BATCH_SIZE):
            batch = distances[:, start : start + _PIVOT_BATCH_SIZE]
            is_candidate = (
                np.abs(batch[left] - batch[right]).max(axis=1) <= self.max_distance
            )
            left = left[is_candidate]
            right = right[is_candidate]
        return left, right


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    bands_per_cell: int = 3,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return edges that span the connected components of distinct ``fingerprint`` values.

    The components are the same as if every pair within ``max_distance`` bits were linked. Each task emits at most one
    edge per input row, regardless of graph density. See ``assign_tiles`` for the other arguments.
    """
    tiles = assign_tiles(fingerprints, max_distance, bands_per_cell, part_rows)
    pivots = Pivots.draw(max_distance, bands_per_cell)

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_link_tiles(pivots, *batch) for batch in _rebatch_by_tile(batches))

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "fingerprint long, other long")
    )


def assign_tiles(
    fingerprints: DataFrame, max_distance: int, bands_per_cell: int, part_rows: int
) -> DataFrame:
    """Assign each ``fingerprint`` to several small groups so every near-duplicate pair shares at least one ``tile``.

    Increasing ``bands_per_cell`` gives smaller cells but more cells per fingerprint. Cells over ``part_rows`` rows are
    salted into parts, and each pair of parts forms a tile, so no task holds an entire skewed cell. This replicates each
    row once per part, so heavily skewed cells are first subdivided by a second set of pivots, whose shifted bands split
    up the bits in which the cell's rows differ.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or bands_per_cell < 2:
        raise ValueError(
            f"Give a distance from 0 to {MAX_DISTANCE} and at least two bands per cell."
        )
    primary_pivots, secondary_pivots = (
        Pivots.draw(max_distance, bands_per_cell, band_shift) for band_shift in (0, 1)
    )
    cells = _split_cells(
        fingerprints.select("fingerprint", lit(0).alias("cell")),
        primary_pivots,
        part_rows,
    )
    is_skewed = col("parts") > len(secondary_pivots.choices)
    salt = pmod(xxhash64("fingerprint"), "parts")
    return (
        cells.filter(~is_skewed)
        .union(_split_cells(cells.filter(is_skewed), secondary_pivots, part_rows))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            xxhash64("cell", least(salt, "other"), greatest(salt, "other")).alias(
                "tile"
            ),
            "fingerprint",
        )
    )


def _split_cells(members: DataFrame, pivots: Pivots, part_rows: int) -> DataFrame:
    """Replace each fingerprint's ``cell`` with its subcells under the given pivots, and add their ``parts`` counts."""

    @arrow_udf("array<long>")
    def compute_cells(fingerprints: pa.Array) -> pa.Array:
        cells = pivots.cells(fingerprints.to_numpy())
        return to_list_array(cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1])

    members = (
        materialize_as_parquet(
            members.select(
                "fingerprint", "cell", compute_cells("fingerprint").alias("inner")
            )
        )
        .withColumn("inner", explode("inner"))
        .select("fingerprint", xxhash64("cell", "inner").alias("cell"))
    )
    sizes = members.groupBy("cell").agg(ceil(F.count("*") / part_rows).alias("parts"))
    return members.join(
        materialize_for_join(sizes.filter(col("parts") > 1)), "cell", "left"
    ).fillna({"parts": 1})


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by tile so that no tile spans batches, yielding arrays of tiles and fingerprints."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        pending = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            pending, [np.searchsorted(pending[0], pending[0, -1])]
        )
        yield complete
    yield pending


def _link_tiles(
    pivots: Pivots, tiles: np.ndarray, fingerprints: np.ndarray
) -> pa.RecordBatch:
    """Scan each tile by distance to the first pivot, and link each matched fingerprint to its component's minimum."""
    distinct, rows = np.unique(fingerprints, return_inverse=True)
    distances = pivots.table(distinct)
    order = np.lexsort((distances[rows, 0], tiles))
    tiles, rows = tiles[order], rows[order]
    sort_keys = distances[rows, 0]
    roots = np.arange(len(distinct))
    positions = np.arange(len(rows))
    for offset in count(1):
        positions = positions[positions + offset < len(rows)]
        in_window = (
            sort_keys[positions + offset] - sort_keys[positions] <= pivots.max_distance
        )
        positions = positions[
            (tiles[positions + offset] == tiles[positions]) & in_window
        ]
        if not len(positions):
            break
        left = rows[positions]
        right = rows[positions + offset]
        is_disconnected = roots[left] != roots[right]
        left, right = pivots.survivors(
            distances, left[is_disconnected], right[is_disconnected]
        )
        is_match = (
            np.bitwise_count((distinct[left] ^ distinct[right]).view(np.uint64))
            <= pivots.max_distance
        )
        merge_local_components(roots, left[is_match], right[is_match])
    is_non_root = roots != np.arange(len(distinct))
    return pa.record_batch(
        {"fingerprint": distinct[is_non_root], "other": distinct[roots[is_non_root]]}
    )
