"""Executor-side training tasks. Each block is solved from the opposite side's messages and emits its own."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank import arrays
from shelfrank.columns import OPPOSITE_SIDE
from shelfrank.models import least_squares
from shelfrank.models.blocks import Block, Keyed, Pairs, iter_block_slices
from shelfrank.models.hosting import HostedPairs
from shelfrank.models.objectives import Objective

MESSAGE_SCHEMA = "block int, sender int, kind string, content binary"

# Vectors needed to solve the non-hot keys in the destination block.
VECTORS = "vectors"
# A block's partial counts and sums, and its partial normal equations, for the hot keys in the destination block.
TALLIES = "tallies"
EQUATIONS = "equations"
# Equations that are well-conditioned enough to be shuffled in single precision, like the vectors.
SHORT_EQUATIONS = "short equations"
# A block's partial Gram matrix. It applies to all opposite-side blocks but is addressed to the first.
GRAM = "gram"
# Hosted pairs plus the inputs needed to compute their tallies and equations later in the stage.
DEFERRED = "deferred"
# Equations dominate the shuffle volume of a large fit, and Spark's compression is ineffective on floats.
_COMPRESSED_KINDS = (EQUATIONS, SHORT_EQUATIONS)


class Message(NamedTuple):
    block: int
    kind: str
    content: Iterable[np.ndarray]


class _MessageAccumulator:
    """Running sums of messages by destination block and kind, buffering at most ``room`` values in total."""

    def __init__(self, room: int):
        self._room = room
        self._held: dict[tuple[int, str], Keyed] = {}

    def take_with(self, partial: Message) -> Message:
        """Pop the matching buffered sum, if any, and return it merged with ``partial``."""
        if buffered := self._held.pop((partial.block, partial.kind), None):
            self._room += buffered.rows.size
            return partial._replace(content=buffered.plus(Keyed(*partial.content)))
        return partial._replace(content=Keyed.total([Keyed(*partial.content)]))

    def add(self, partials: Iterable[Message]) -> Iterator[Message]:
        """Accumulate the partials and yield any sums that do not fit in the buffer."""
        for total in map(self.take_with, partials):
            if total.content.rows.size <= self._room:
                self._room -= total.content.rows.size
                self._held[total.block, total.kind] = total.content
            else:
                yield total

    def finish(self, final_partials: Iterable[Message]) -> Iterator[Message]:
        """Flush all sums, yielding each as soon as its final partial has been merged."""
        yield from map(self.take_with, final_partials)
        while self._held:
            key, total = self._held.popitem()
            yield Message(*key, total)


class SideTasks(NamedTuple):
    """Operations on the blocks of one side. Each public method is the body of a Spark task."""

    objective: Objective
    side: str
    defers: bool
    """Whether building equations for the opposite side's hot keys is deferred to :meth:`combine`."""
    summed_values: int
    """Maximum number of values that :meth:`combine` may buffer as running sums."""
    waiting_values: int
    """Buffered value count at which :meth:`combine` aggregates hosted pairs. Until then, it need hold no equations."""

    @property
    def vector_schema(self) -> str:
        return f"block int, id bigint, observations bigint, vector {self.objective.vector_type}"

    def announce(self, block_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        """Build messages from stored vectors. Vectors with no pairs still contribute to the Gram matrix."""
        vector_table = vector_table.sort_by("id")
        vectors = Keyed(
            vector_table["id"].to_numpy(), arrays.to_matrix(vector_table["vector"])
        )
        return self._messages(Block.from_row(block_table), vectors)

    def solve_and_announce(self, messages: pa.Table, block_table: pa.Table) -> pa.Table:
        block = Block.from_row(block_table)
        ids, solved = self._solve(block, _sum_messages_by_kind(messages))
        return self._messages(block, Keyed(ids, solved[:, 1:]))

    def solve_and_report(self, messages: pa.Table, block_table: pa.Table) -> pa.Table:
        block = Block.from_row(block_table)
        ids, solved = self._solve(block, _sum_messages_by_kind(messages))
        return pa.table(
            {
                "block": np.full(len(ids), block.number, np.int32),
                "id": ids,
                "observations": solved[:, 0].astype(np.int64),
                "vector": arrays.to_lists(self._as_kept(solved[:, 1:])),
            }
        )

    def combine(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Combine a task's partials map-side by destination block. Sums that exceed the buffer are emitted early."""
        accumulator = _MessageAccumulator(self.summed_values)
        pair_buffer = HostedPairs()
        for batch in batches:
            is_partial = batch["kind"].to_numpy(zero_copy_only=False) != VECTORS
            yield batch.filter(~is_partial)
            for index in np.flatnonzero(is_partial).tolist():
                sender = batch["sender"][index].as_py()
                for total in accumulator.add(self._shares(batch, index, pair_buffer)):
                    yield from _build_message_table(sender, [total]).to_batches()
        for total in accumulator.finish(self._for_hot_partners(pair_buffer)):
            yield from _build_message_table(sender, [total]).to_batches()

    def _shares(
        self, batch: pa.RecordBatch, index: int, pair_buffer: HostedPairs
    ) -> Iterator[Message]:
        """Yield the message at ``index``, or buffer it if deferred, first flushing ``pair_buffer`` if it is full."""
        kind = batch["kind"][index].as_py()
        content = deserialize_message(kind, batch["content"][index])
        if kind != DEFERRED:
            yield Message(batch["block"][index].as_py(), kind, content)
            return
        if pair_buffer.values >= self.waiting_values:
            yield from self._for_hot_partners(pair_buffer)
        ids, vectors, global_mean, *pair_arrays = content
        self._host(
            pair_buffer, Pairs(*pair_arrays), Keyed(ids, vectors), global_mean.item()
        )

    def _solve(self, block: Block, inputs: dict[str, Keyed]) -> Keyed:
        """Solve the block and return one row per id: its observation count followed by its updated vector."""
        objective, side = self.objective, self.side
        gram = inputs[GRAM].rows if GRAM in inputs else None

        def solve_vectors(ids, solver, problems, aggregates) -> Keyed:
            observations = aggregates[:, 0]
            sums = aggregates[:, 1:]
            solutions = solver(
                problems,
                objective.penalty(observations),
                gram,
                objective.prior(side, sums),
            )
            vectors = objective.vectors(side, solutions, observations, sums)
            return Keyed(ids, np.column_stack([observations, vectors]))

        results = []
        if len(block.own.owners):
            problems, aggregates = block.own.problems(
                objective, side, inputs[VECTORS], block.mean
            )
            results.append(
                solve_vectors(
                    block.own.owners, least_squares.solve, problems, aggregates
                )
            )
        if EQUATIONS in inputs:
            (ids, equations), aggregates = inputs[EQUATIONS], inputs[TALLIES].rows
            results.append(
                solve_vectors(
                    ids, least_squares.solve_normal_equations, equations, aggregates
                )
            )
        if len(results) > 1:
            return Keyed.total(results)
        return results[0] if results else Keyed(np.empty(0, np.int64), np.empty((0, 1)))

    def _messages(self, block: Block, vectors: Keyed) -> pa.Table:
        return _build_message_table(
            block.number,
            self._outbox(block, Keyed(vectors.ids, self._as_kept(vectors.rows))),
        )

    def _outbox(self, block: Block, vectors: Keyed) -> Iterator[Message]:
        target_blocks, ids = block.routes
        for target_block, block_slice in iter_block_slices(target_blocks):
            yield Message(
                target_block,
                VECTORS,
                (ids[block_slice], vectors.rows_of(ids[block_slice])),
            )
        if len(block.hosted.owners) and self.defers:
            yield Message(
                block.number,
                DEFERRED,
                (*vectors, np.array([block.mean]), *block.hosted),
            )
        elif len(block.hosted.owners):
            yield from self._for_hot_partners(
                self._host(HostedPairs(), block.hosted, vectors, block.mean)
            )
        if self.objective.covers_unobserved and len(vectors.ids):
            gram = least_squares.gram_matrix(vectors.rows)
            yield Message(block.first_partner_block, GRAM, (np.arange(len(gram)), gram))

    def _host(
        self, pair_buffer: HostedPairs, pairs: Pairs, vectors: Keyed, global_mean: float
    ) -> HostedPairs:
        problems, aggregates = pairs.problems(
            self.objective, OPPOSITE_SIDE[self.side], vectors, global_mean
        )
        pair_buffer.add(
            pairs, problems, aggregates, self._travels_short(problems, aggregates[:, 0])
        )
        return pair_buffer

    def _for_hot_partners(self, pair_buffer: HostedPairs) -> Iterator[Message]:
        for target_block, aggregates, problems, use_fp32 in pair_buffer.drain():
            ids = aggregates.ids
            equations = least_squares.normal_equations(problems)
            yield Message(target_block, TALLIES, aggregates)
            if use_fp32.any():
                yield Message(
                    target_block,
                    SHORT_EQUATIONS,
                    (ids[use_fp32], equations[use_fp32].astype(np.float32)),
                )
            if not use_fp32.all():
                yield Message(
                    target_block, EQUATIONS, (ids[~use_fp32], equations[~use_fp32])
                )

    def _travels_short(
        self, problems: least_squares.LeastSquaresProblems, observations: np.ndarray
    ) -> np.ndarray:
        if self.objective.double_precision or not self.defers:
            return np.zeros(len(observations), bool)
        gram = (
            least_squares.gram_matrix(problems.regressors)
            if self.objective.covers_unobserved
            else None
        )
        return least_squares.is_well_conditioned(
            problems, self.objective.penalty(observations), gram
        )

    def _as_kept(self, vectors: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            vectors, np.float64 if self.objective.double_precision else np.float32
        )


def merge_messages(messages: pa.Table) -> pa.Table:
    """Merge the messages for one ``relay`` and destination block into a single message per kind."""
    block = messages["block"][0].as_py()
    relay = messages["relay"][0].as_py()
    return _build_message_table(
        relay,
        [Message(block, *total) for total in _sum_messages_by_kind(messages).items()],
    )


def deserialize_message(kind: str, payload: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize a message payload into arrays, decompressing it if needed."""
    ids, *rest = arrays.deserialize_arrays(payload)
    return (
        [ids, arrays.decompress_matrix(*rest)]
        if kind in _COMPRESSED_KINDS
        else [ids, *rest]
    )


def _packed(kind: str, content: Iterable[np.ndarray]) -> bytes:
    ids, *rest = content
    return arrays.serialize_arrays(
        [ids, *arrays.compress_matrix(*rest)]
        if kind in _COMPRESSED_KINDS
        else [ids, *rest]
    )


def _sum_messages_by_kind(messages: pa.Table) -> dict[str, Keyed]:
    """Sum messages by kind, in sender order so that results are deterministic across task retries."""
    kinds = messages["kind"].to_pylist()
    payloads = messages["content"]
    by_kind = {}
    for _, kind, index in sorted(
        zip(messages["sender"].to_pylist(), kinds, range(len(kinds)))
    ):
        partials = by_kind.setdefault(
            EQUATIONS if kind == SHORT_EQUATIONS else kind, []
        )
        partials.append((kind, payloads[index]))
    return {
        kind: _sum_partials(partials, None if kind == VECTORS else np.float64)
        for kind, partials in by_kind.items()
    }


def _sum_partials(
    partials: list[tuple[str, pa.BinaryScalar]], dtype: type | None
) -> Keyed:
    """Sum serialized partials by id, decompressing them lazily, one at a time."""
    all_ids = [arrays.deserialize_arrays(payload)[0] for _, payload in partials]
    return Keyed.running_total(
        all_ids, (Keyed(*deserialize_message(*partial)) for partial in partials), dtype
    )


def _build_message_table(sender: int, messages: Iterable[Message]) -> pa.Table:
    """Serialize messages directly into an Arrow table's backing buffer to avoid a second copy in memory."""
    blocks = []
    kinds = []
    offsets = [0]
    payloads = bytearray()
    for block, kind, content in messages:
        payloads += _packed(kind, content)
        blocks.append(block)
        kinds.append(kind)
        offsets.append(len(payloads))
    buffers = [None, pa.py_buffer(np.array(offsets, np.int32)), pa.py_buffer(payloads)]
    return pa.table(
        {
            "block": pa.array(blocks, pa.int32()),
            "sender": pa.array([sender] * len(blocks), pa.int32()),
            "kind": pa.array(kinds, pa.string()),
            "content": pa.Array.from_buffers(pa.binary(), len(blocks), buffers),
        }
    )
