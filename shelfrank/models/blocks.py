"""In-memory representation of a user or item block within a training task.

A regular entity (user or item) stores its pairs in its own block and receives the vectors of its
partners on the opposite side. A *hot* entity has too many pairs for that: they are *hosted* in the
partners' blocks, which send it only their partial normal equations.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank import arrays
from shelfrank.models.least_squares import LeastSquaresProblems
from shelfrank.models.objectives import Objective
from shelfrank.models.sizing import HELD_OUT

BLOCK_SCHEMA = "block int, first_partner_block int, mean double, own binary, hosted binary, routes binary"


class Keyed(NamedTuple):
    """Numeric rows keyed by unique id."""

    ids: np.ndarray
    rows: np.ndarray

    @classmethod
    def total(cls, parts: Sequence["Keyed"], dtype: type | None = None) -> "Keyed":
        """Sum rows by id and return them in ascending id order."""
        return cls.running_total([part.ids for part in parts], parts, dtype)

    @classmethod
    def running_total(
        cls, all_ids: Sequence[np.ndarray], parts: Iterable["Keyed"], dtype: type | None
    ) -> "Keyed":
        """Like :meth:`total`, but for lazily generated parts whose ids are known in advance."""
        ids = np.unique(np.concatenate(all_ids))
        sums = None
        for part in parts:
            if sums is None:
                sums = arrays.mmap_zeros(
                    (len(ids), part.rows.shape[1]), dtype or part.rows.dtype
                )
            sums[np.searchsorted(ids, part.ids)] += part.rows
        return cls(ids, sums)

    def plus(self, other: "Keyed") -> "Keyed":
        """Add ``other`` by id, updating this instance in place if both have the same ids."""
        if not np.array_equal(self.ids, other.ids):
            return Keyed.total([self, other])
        np.add(self.rows, other.rows, out=self.rows)
        return self

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        """Look up the rows for ``ids``. Requires ``self.ids`` to be sorted in ascending order."""
        if np.array_equal(self.ids, ids):
            return self.rows
        indices = np.searchsorted(self.ids, ids)
        if not np.array_equal(self.ids.take(indices, mode="clip"), ids):
            raise KeyError("a block lacks a vector that one of its pairs needs")
        return self.rows[indices]


class Pairs(NamedTuple):
    """Pairs grouped by owner in CSR layout: ``owners[i]`` has pairs ``starts[i]:starts[i + 1]``."""

    owners: np.ndarray
    owner_blocks: np.ndarray
    starts: np.ndarray
    partners: np.ndarray
    partner_of_pair: np.ndarray
    rows: np.ndarray
    totals: np.ndarray
    total_of_pair: np.ndarray

    @classmethod
    def group(
        cls, links: pa.Table, owner_col: str, owner_block_col: str, partner_col: str
    ) -> "Pairs":
        """Group links by owner, summing duplicate pairs. Links must be sorted by owner block, owner and partner."""
        owners = links[owner_col].to_numpy()
        partners = links[partner_col].to_numpy()
        pair_starts = _find_run_starts(owners, partners)
        row_counts, totals = (
            np.add.reduceat(links[name].to_numpy(), pair_starts)
            for name in ("rows", "total")
        )
        owner_starts = _find_run_starts(owners[pair_starts])
        row_counts = _downcast(row_counts)
        totals, total_of_pair = _dictionary_encode(totals)
        partners, partner_of_pair = _dictionary_encode(partners[pair_starts])
        return cls(
            owners[pair_starts[owner_starts]],
            links[owner_block_col].to_numpy()[pair_starts[owner_starts]],
            np.append(owner_starts, len(pair_starts)),
            partners,
            partner_of_pair,
            row_counts,
            totals,
            total_of_pair,
        )

    def problems(
        self, objective: Objective, side: str, vectors: Keyed, mean: float
    ) -> tuple[LeastSquaresProblems, np.ndarray]:
        """Build each owner's least-squares problem and statistics (observation count, then the objective's sums)."""
        partner_vectors = vectors.rows_of(self.partners)
        offsets = objective.offsets(partner_vectors, mean)[self.partner_of_pair]
        curvature, target, observations = objective.pair_terms(
            self.rows, self.totals[self.total_of_pair], offsets
        )
        summands = (
            values[self.partner_of_pair]
            for values in objective.summands(side, partner_vectors)
        )
        stats = [np.add.reduceat(observations, self.starts[:-1], dtype=np.float64)]
        stats += [np.add.reduceat(values, self.starts[:-1]) for values in summands]
        regressors = objective.regressors(partner_vectors)
        problems = LeastSquaresProblems(
            self.starts, self.partner_of_pair, regressors, curvature, target
        )
        return problems, np.column_stack(stats)


class Block(NamedTuple):
    number: int
    first_partner_block: int
    mean: float
    own: Pairs
    """Pairs owned by this block's regular (non-hot) entities."""
    hosted: Pairs
    """Pairs between hot partners and this block's entities."""
    routes: Sequence[np.ndarray]
    """Routing table as parallel arrays: sorted partner blocks, and the entity ids whose vectors they need."""

    @classmethod
    def per_fold(
        cls, bucket: int, means: Sequence[float], links: pa.Table
    ) -> Iterator["Block"]:
        """Yield one block per fold for a bucket of entities. The block columns of ``links`` hold bucket ids.

        Only row indices are sorted, so at most one subset of the links is copied at a time.
        """

        def select_links(selection: np.ndarray, *columns: str) -> pa.Table:
            return pa.table(
                {name: links[name].to_numpy()[selection] for name in columns}
            )

        def argsort_links(mask: np.ndarray, *columns: str) -> np.ndarray:
            order = pc.sort_indices(
                select_links(mask, *columns), [(name, "ascending") for name in columns]
            )
            return _downcast(np.flatnonzero(mask))[order.to_numpy()]

        def group_links(indices: np.ndarray, *columns: str) -> Pairs:
            return Pairs.group(
                select_links(indices, *columns, "rows", "total"), *columns
            )

        is_hot = links["is_hot"].to_numpy()
        is_hosted = links["partner_is_hot"].to_numpy()
        num_folds = len(means)
        sorted_indices = (
            argsort_links(~is_hot, "id", "partner", HELD_OUT),
            argsort_links(is_hosted, "partner_block", "partner", "id", HELD_OUT),
            argsort_links(~is_hosted, "partner_block", "id"),
        )
        for fold, mean in enumerate(means):
            is_train = links[HELD_OUT].to_numpy() != fold
            own, hosted, routed = (
                indices[is_train[indices]] for indices in sorted_indices
            )
            grouped = group_links(own, "id", "block", "partner"), group_links(
                hosted, "partner", "partner_block", "id"
            )
            own, hosted = (
                pairs._replace(owner_blocks=pairs.owner_blocks * num_folds + fold)
                for pairs in grouped
            )
            dst_blocks = links["partner_block"].to_numpy()[routed] * num_folds + fold
            ids = links["id"].to_numpy()[routed]
            unique_idx = _find_run_starts(dst_blocks, ids)
            yield cls(
                bucket * num_folds + fold,
                fold,
                mean,
                own,
                hosted,
                (dst_blocks[unique_idx], ids[unique_idx]),
            )

    @classmethod
    def from_row(cls, row: pa.Table) -> "Block":
        scalars = (
            row[name][0].as_py() for name in ("block", "first_partner_block", "mean")
        )
        own, hosted, routes = (
            arrays.deserialize_arrays(row[name][0])
            for name in ("own", "hosted", "routes")
        )
        return cls(*scalars, Pairs(*own), Pairs(*hosted), routes)

    def to_row(self) -> pa.Table:
        """Serialize the block to the single ``BLOCK_SCHEMA`` row that every iteration reads."""
        return pa.table(
            {
                "block": np.int32([self.number]),
                "first_partner_block": np.int32([self.first_partner_block]),
                "mean": [self.mean],
                **{
                    name: [arrays.serialize_arrays(getattr(self, name))]
                    for name in ("own", "hosted", "routes")
                },
            }
        )


def iter_block_slices(block_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over ``(block id, slice)`` for each distinct value in a sorted array of block ids."""
    unique_ids, starts = np.unique(block_ids, return_index=True)
    return zip(unique_ids.tolist(), map(slice, starts, [*starts[1:], len(block_ids)]))


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    dictionary, indices = np.unique(values, return_inverse=True)
    return dictionary, _downcast(indices)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
