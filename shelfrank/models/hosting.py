"""Buffering of hosted pairs across blocks, so each hot partner's normal equations are built only once."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from shelfrank import arrays
from shelfrank.models.blocks import Keyed, Pairs, iter_block_slices
from shelfrank.models.least_squares import LeastSquaresProblems

# Approximate memory footprint of a buffered pair, in vector elements.
_VALUES_PER_PAIR = 5


class HostedPairs:
    """A buffer of hosted pairs.

    Normal equations grow quadratically with rank, so at high rank the raw vectors use less memory.
    """

    def __init__(self):
        self.values = 0
        self._regressors: list[np.ndarray] = []
        self._parts: dict[int, list[tuple]] = defaultdict(list)

    def add(
        self,
        hosted: Pairs,
        problems: LeastSquaresProblems,
        stats: np.ndarray,
        float32_safe: np.ndarray,
    ) -> None:
        """Buffer one block's pairs. ``float32_safe`` flags owners whose partial equations tolerate single precision."""
        regressor_idx = problems.partner_of_pair.astype(np.int32) + sum(
            map(len, self._regressors)
        )
        per_owner = hosted.owners.copy(), np.diff(hosted.starts), float32_safe
        per_pair = regressor_idx, problems.curvature.copy(), problems.target
        for dst_block, owner_slice in iter_block_slices(hosted.owner_blocks):
            pair_slice = slice(
                hosted.starts[owner_slice.start], hosted.starts[owner_slice.stop]
            )
            self._parts[dst_block].append(
                (
                    stats[owner_slice],
                    *(x[owner_slice] for x in per_owner),
                    *(x[pair_slice] for x in per_pair),
                )
            )
        self._regressors.append(arrays.mmap_vstack([problems.regressors]))
        self.values += problems.regressors.size + _VALUES_PER_PAIR * len(regressor_idx)

    def drain(self) -> Iterator[tuple[int, Keyed, LeastSquaresProblems, np.ndarray]]:
        """Empty the buffer, yielding each destination block with its owners' stats, problems and float32-safe mask."""
        if not self._regressors:
            return
        regressors, self.values = arrays.mmap_vstack(self._regressors), 0
        for dst_block in sorted(self._parts):
            stats, *columns = zip(*self._parts.pop(dst_block))
            stats = Keyed.total([Keyed(*part) for part in zip(columns[0], stats)])
            owners, sizes, float32_safe, regressor_idx, curvature, target = map(
                np.concatenate, columns
            )
            owner_of_pair = np.repeat(owners, sizes)
            order = np.argsort(owner_of_pair, kind="stable")
            starts = np.append(
                np.searchsorted(owner_of_pair, stats.ids, sorter=order), len(order)
            )
            problems = LeastSquaresProblems(
                starts,
                regressor_idx[order],
                regressors,
                curvature[order],
                target[order],
            )
            yield dst_block, stats, problems, ~np.isin(stats.ids, owners[~float32_safe])
