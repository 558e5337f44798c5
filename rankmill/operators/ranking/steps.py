"""Per-shard computation of a PageRank iteration. Matrices have one row per walk and one column per article."""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankmill.operators.shards import compress_numbers, decompress_numbers, run_starts

_MESSAGES_TYPE = "ARRAY<STRUCT<receiver: INT, parcel: BINARY>>"
LAYOUT_SCHEMA = (
    f"shard INT, ids BINARY, links BINARY, parcels {_MESSAGES_TYPE}, "
    "totals ARRAY<STRUCT<members: BIGINT, landings: BIGINT, whole: DOUBLE, dangling: DOUBLE>>, start BINARY"
)
STATE_SCHEMA = f"ranks ARRAY<BINARY>, parcels {_MESSAGES_TYPE}, deltas ARRAY<DOUBLE>, dangling ARRAY<DOUBLE>"


@dataclass(frozen=True)
class _ShardLinks:
    """A shard's link structure, reused across iterations.

    Each graph row has an article index (``owner``) and an inverse out-degree (``share``). ``sources`` lists the source
    rows of each link group, ``starts`` gives each group's offset into it, and ``cuts`` each receiver's first group.
    """

    owner: np.ndarray
    share: np.ndarray
    sources: np.ndarray
    starts: np.ndarray
    receivers: list[int]
    cuts: np.ndarray
    is_member: np.ndarray
    is_landing: np.ndarray
    is_dangling: np.ndarray


def lay_out(rows: pa.Table) -> pa.Table:
    """Build a shard's ``LAYOUT_SCHEMA`` row. Its messages list the target ids that the shard contributes to."""
    shard = rows["shard"][0].as_py()
    ids, article_idx = np.unique(rows["article_id"].to_numpy(), return_inverse=True)

    def to_matrix(name: str) -> np.ndarray:
        return pc.list_flatten(rows[name]).to_numpy().reshape(len(rows), -1).T

    def max_per_article(name: str) -> np.ndarray:
        values = to_matrix(name)
        maxima = np.full((len(values), len(ids)), np.nan)
        for walk, row_values in enumerate(values):
            np.fmax.at(maxima[walk], article_idx, row_values)
        return maxima

    targets, target_shards = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("targets", "homes")
    )
    sources = (
        pc.list_parent_indices(rows["targets"].combine_chunks())
        .to_numpy()
        .astype(np.int32)
    )
    order, is_group_start, is_fan_out = _bundle_links(sources, targets, target_shards)
    sources = sources[order]
    targets = targets[order]
    target_shards = target_shards[order]
    source_mask = is_group_start | ~is_fan_out
    target_mask = is_group_start | is_fan_out
    receivers = np.union1d(target_shards[is_group_start], [shard]).tolist()
    teleport_flags = max_per_article("landing")
    initial_weights = np.nan_to_num(max_per_article("start"))
    outdeg = to_matrix("outdeg")
    links = _ShardLinks(
        owner=article_idx.astype(np.int32),
        share=np.divide(1, outdeg, out=np.zeros(outdeg.shape), where=outdeg > 0),
        sources=sources[source_mask],
        starts=np.flatnonzero(is_group_start[source_mask]).astype(np.int32),
        receivers=receivers,
        cuts=np.searchsorted(target_shards[is_group_start], receivers),
        is_member=~np.isnan(teleport_flags),
        is_landing=teleport_flags == 1,
        is_dangling=max_per_article("outdeg") == 0,
    )
    metrics = dict(
        members=links.is_member,
        landings=links.is_landing,
        whole=initial_weights,
        dangling=initial_weights * links.is_dangling,
    )
    totals = pa.StructArray.from_arrays(
        [values.sum(axis=1) for values in metrics.values()], list(metrics)
    )
    routing = np.stack([targets[target_mask], is_group_start[target_mask]])
    offsets = np.searchsorted(target_shards[target_mask], receivers[1:])
    payloads = [compress_numbers(part) for part in np.split(routing, offsets, axis=1)]
    messages = pa.StructArray.from_arrays(
        [pa.array(receivers, pa.int32()), payloads], ["receiver", "parcel"]
    )
    return pa.table(
        {
            "shard": pa.array([shard], pa.int32()),
            "ids": [ids.tobytes()],
            "links": [pickle.dumps(vars(links))],
            "parcels": pa.ListArray.from_arrays([0, len(messages)], messages),
            "totals": pa.ListArray.from_arrays([0, len(totals)], totals),
            "start": [initial_weights.tobytes()],
        }
    )


def _bundle_links(
    sources: np.ndarray, targets: np.ndarray, target_shards: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort links by receiver and group, plus group-start and fan-out masks in that order.

    A group sends one value per iteration. It holds either all links to one target, whose contributions are summed, or
    links from one source into one shard (fan-out), which carry the same contribution. Fan-out is used where it is cheaper.
    """
    _, target_group, sizes = np.unique(targets, return_inverse=True, return_counts=True)
    _, source_group = np.unique(
        target_shards.astype(np.int64) << 32 | sources, return_inverse=True
    )
    prefers_sum = np.bincount(source_group, 1 / sizes[target_group])[source_group] < 1
    is_fan_out = np.bincount(target_group, prefers_sum)[target_group] == 0
    groups = np.where(is_fan_out, len(sizes) + source_group, target_group)
    order = np.lexsort((groups, target_shards))
    return order, np.diff(groups[order], prepend=-1) != 0, is_fan_out[order]


def find_places(ids: bytes, addresses: list) -> dict[int, bytes]:
    """Map each sender to the column and link group indices of its targets. Unknown targets map to an extra column."""
    known_ids = np.frombuffer(ids, np.int64)
    routing = {}
    for sender, payload in addresses:
        targets, is_group_start = decompress_numbers(payload, np.int64).reshape(2, -1)
        positions = np.searchsorted(known_ids, targets)
        is_known = known_ids.take(positions, mode="clip") == targets
        columns = np.where(is_known, positions, len(known_ids))
        routing[sender] = (
            np.stack([columns, is_group_start.cumsum() - 1]).astype(np.int32).tobytes()
        )
    return routing


@dataclass(frozen=True)
class Step:
    """One iteration: the indices of the active ``walks``, their ``dampings`` and quantization steps (``grains``).

    A quantization step is a power of two, or 0 for none. Values are sent as integer multiples of it, which compress well.
    ``number`` is the iteration within this run, with 0 for initialization; ``is_saved`` marks checkpointed iterations.
    ``leaders`` holds the reference row that each walk's deltas derive from. Only reference walks send contributions.
    A walk without a quantization step may instead round each delta to ``bits`` significant bits of the value it updates.
    """

    number: int
    is_saved: bool
    walks: list[int]
    dampings: list[float]
    grains: list[float]
    leaders: list[int]
    bits: list[int]

    def begin(
        self,
        total_weights: list[float],
        shard: int,
        serialized_links: bytes,
        initial_weights: bytes,
    ) -> tuple:
        """Build the initial ``STATE_SCHEMA`` row, whose messages are based on full ranks rather than deltas."""
        links = _ShardLinks(**pickle.loads(serialized_links))
        ranks = (
            np.frombuffer(initial_weights).reshape(links.is_member.shape)
            / np.c_[total_weights]
        )
        return self._state(shard, links, ranks, ranks, np.zeros_like(ranks))

    def take(
        self,
        previous_step: "Step",
        teleport_terms: list[float],
        shard: int,
        serialized_links: bytes,
        routing: dict,
        saved_ranks: list,
        messages: list,
    ) -> tuple:
        """Compute the next ``STATE_SCHEMA`` row from the messages of ``previous_step`` and the checkpointed ranks."""
        links = _ShardLinks(**pickle.loads(serialized_links))
        base_ranks = np.stack(
            [np.nan_to_num(np.frombuffer(saved_ranks[walk])) for walk in self.walks]
        )
        received = np.zeros((len(base_ranks), base_ranks.shape[1] + 1))
        cumulative_delta = None
        active_rows = [previous_step.walks.index(walk) for walk in self.walks]
        for sender, payload in sorted(messages):
            columns, groups = (
                np.frombuffer(routing[sender], np.int32).astype(np.intp).reshape(2, -1)
            )
            values = previous_step._unpack(payload)[active_rows]
            for sums, contribs in zip(received, values):
                np.add.at(sums, columns, contribs[groups])
            if sender == shard:
                cumulative_delta = values[:, -base_ranks.shape[1] :]
        delta = (
            received[:, :-1] * links.is_member[self.walks]
            + np.c_[teleport_terms] * links.is_landing[self.walks]
        )
        if self.number == 1:
            delta -= base_ranks
        delta = (
            delta[self.leaders]
            * np.c_[
                [
                    self._ratio(row, reference_row)
                    for row, reference_row in enumerate(self.leaders)
                ]
            ]
        )
        cumulative_delta = cumulative_delta + delta
        return self._state(
            shard,
            links,
            np.maximum(base_ranks + cumulative_delta, 0),
            delta,
            cumulative_delta,
        )

    def _state(
        self,
        shard: int,
        links: _ShardLinks,
        ranks: np.ndarray,
        delta: np.ndarray,
        cumulative_delta: np.ndarray,
    ) -> tuple:
        sums = np.zeros((len(ranks), len(links.starts)))
        serialized_ranks = [None] * len(links.share)
        sources = links.sources.astype(np.intp)
        starts = links.starts.astype(np.intp)
        for row, (walk, damping, quant_step) in enumerate(
            zip(self.walks, self.dampings, self.grains)
        ):
            if self.leaders[row] == row:
                contribs = _quantize(
                    damping * delta[row][links.owner] * links.share[walk], quant_step
                )
                sums[row] = np.add.reduceat(contribs[sources], starts)
                if self.bits[row]:
                    full_contribs = (
                        damping * ranks[row][links.owner] * links.share[walk]
                    )
                    sums[row] = _round_to_significant_bits(
                        sums[row],
                        np.add.reduceat(full_contribs[sources], starts),
                        self.bits[row],
                    )
            cumulative_delta[row] = (
                0
                if self.is_saved
                else _round_to_significant_bits(
                    _quantize(cumulative_delta[row], quant_step),
                    ranks[row],
                    self.bits[row],
                )
            )
            serialized_ranks[walk] = np.where(
                links.is_member[walk], ranks[row], np.nan
            ).tobytes()
        # A shard also sends itself its cumulative delta since the checkpoint, so the previous state is read only once.
        messages = [
            (
                receiver,
                self._pack(
                    np.hstack([part, cumulative_delta]) if receiver == shard else part
                ),
            )
            for receiver, part in zip(
                links.receivers, np.split(sums, links.cuts[1:], axis=1)
            )
        ]
        dangling_delta = (delta * links.is_dangling[self.walks]).sum(axis=1)
        return (
            serialized_ranks,
            messages,
            np.abs(delta).sum(axis=1).tolist(),
            dangling_delta.tolist(),
        )

    def _ratio(self, row: int, reference_row: int) -> float:
        return (
            1.0
            if row == reference_row
            else (self.dampings[row] / (self.dampings[reference_row] or 1))
            ** self.number
        )

    def _guesses(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row, prediction)`` pairs, predicting each row from another walk so that only residuals are sent.

        Walks on nearly identical graphs have similar deltas, proportional to ``damping ** iteration``.
        """
        rows = [
            row
            for row, quant_step in enumerate(self.grains)
            if quant_step and self.leaders[row] == row
        ]
        for reference_row, row in pairwise(
            sorted(rows, key=lambda row: -self.dampings[row])
        ):
            yield row, _quantize(
                values[reference_row] * self._ratio(row, reference_row),
                self.grains[row],
            )

    def _pack(self, values: np.ndarray) -> bytes:
        residuals = values.copy()
        for row, prediction in self._guesses(values):
            residuals[row] -= prediction
        return pickle.dumps(
            [
                _encode_values(row, quant_step)
                for row, quant_step in zip(residuals, self.grains)
            ]
        )

    def _unpack(self, payload: bytes) -> np.ndarray:
        values = np.stack([_decode_values(*row) for row in pickle.loads(payload)])
        for row, prediction in self._guesses(values):
            values[row] += prediction
        return values


def _encode_values(values: np.ndarray, quant_step: float) -> tuple[float, bytes]:
    """Compress values as zigzag-encoded multiples of ``quant_step``, returning the step and the payload.

    Falls back to compressed floats with a step of 0 if quantization is disabled or the integers would overflow.
    """
    if not np.abs(values).max(initial=0) < quant_step * 2**62:
        return 0.0, compress_numbers(values)
    quantized = (values / quant_step).astype(np.int64)
    return quant_step, compress_numbers((quantized << 1) ^ (quantized >> 63))


def _decode_values(quant_step: float, payload: bytes) -> np.ndarray:
    if not quant_step:
        return decompress_numbers(payload)
    zigzag = decompress_numbers(payload, np.int64)
    return ((zigzag >> 1) ^ -(zigzag & 1)) * quant_step


def _round_to_significant_bits(
    deltas: np.ndarray, reference_values: np.ndarray, bits: int
) -> np.ndarray:
    """Round each delta to ``bits`` significant bits of its reference value. Rounding is skipped if ``bits`` is 0."""
    if not bits:
        return deltas
    shifts = bits - np.frexp(reference_values)[1]
    return np.ldexp(np.rint(np.ldexp(deltas, shifts)), -shifts) + 0.0


def _quantize(values: np.ndarray | float, quant_step: float) -> np.ndarray | float:
    # Adding 0.0 normalizes negative zero.
    return np.rint(values / quant_step) * quant_step + 0.0 if quant_step else values
