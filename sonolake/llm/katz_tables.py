"""Executor-side logic for one order of a Katz model: n-gram sharding, lookups and backoff weights.

Count tables hold ``(*gram, count)`` rows. Context tables hold ``(*context, denominator, weight)``, where the weight
is a double bit-cast to int64. Both are sharded by context, so an n-gram lookup only needs a single shard.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from sonolake.llm.batches import concat_ranges
from sonolake.llm.grams import (
    PACKED_BLOCK_SCHEMA,
    aggregate_by_key,
    find_rows,
    unpack_blocks,
    hash_rows,
    pack_blocks,
)
from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)

# A message is a packed block of lookup requests ``(row_id, *gram)`` or costs ``(row_id, cost)``.
# The row id is the text's surrogate id (the ``owner`` column).
MESSAGE_SCHEMA = f"{PACKED_BLOCK_SCHEMA}, is_cost boolean"
# Costs are fixed-point negative log10 probabilities in this unit, so their sums are order-independent.
_COST_UNIT = 2.0**-32
_ROWS_PER_PACKED_BLOCK = 1 << 14


def good_turing_discounts(
    counts_of_counts: Mapping[int, int], reliable_above: int
) -> np.ndarray:
    """Return Katz discount factors for counts 0 to ``reliable_above + 1``. The last also covers all higher counts.

    A count is left undiscounted if its estimated factor is not between 0 and 1.
    """
    histogram = np.array(
        [counts_of_counts.get(count, 0) for count in range(reliable_above + 2)], float
    )
    counts = np.arange(1, reliable_above + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (reliable_above + 1) * histogram[-1] / histogram[1]
        factors = (
            (counts + 1) * histogram[2:] / (counts * histogram[1:-1]) - correction
        ) / (1 - correction)
    return np.concatenate(
        [[1.0], np.where((factors > 0) & (factors < 1), factors, 1.0), [1.0]]
    )


def pack_shard(rows: np.ndarray, shard_id: int) -> pa.Table:
    """Pack a shard's rows into blocks small enough for Spark to sort and buffer."""
    rows = rows[:, np.argsort(rows[0])]
    chunks = np.array_split(rows, rows.shape[1] // _ROWS_PER_PACKED_BLOCK + 1, axis=1)
    return pa.concat_tables(
        pack_blocks(chunk, np.full(chunk.shape[1], shard_id)) for chunk in chunks
    )


@dataclass(frozen=True)
class NgramOrder:
    """Bounded-size state for one n-gram order, sent to every task.

    ``crowded`` holds ``(*context, n_splits)`` rows for skewed contexts, whose n-grams are hash-partitioned by last
    word across ``n_splits`` shards. ``head`` holds ``(*gram, count, probability)`` for the most frequent n-grams,
    so their lookups need no shuffle. ``lanes`` is the number of salt buckets per shard, which scales with the size
    of the scored corpus relative to the training corpus.
    """

    length: int
    shards: int
    crowded: Broadcast
    discounts: np.ndarray | None = None
    head: Broadcast | None = None
    lanes: int = 1

    def _homes(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's first shard id and the number of shards it spans."""
        skewed_contexts = self.crowded.value
        first_shard_ids = (hash_rows(contexts) % np.uint64(self.shards)).view(np.int64)
        return (
            first_shard_ids,
            np.append(skewed_contexts[-1], 1)[
                find_rows(skewed_contexts[:-1], contexts)
            ],
        )

    def shards_of(self, grams: np.ndarray) -> np.ndarray:
        shard_ids, n_splits = self._homes(grams[:-1])
        skewed_idx = np.flatnonzero(n_splits > 1)
        shard_ids[skewed_idx] = (
            shard_ids[skewed_idx]
            + hash_rows(grams[-1:, skewed_idx]).view(np.int64) % n_splits[skewed_idx]
        ) % self.shards
        return shard_ids

    def send_counts(self, grams: np.ndarray, counts: np.ndarray) -> pa.Table:
        rows = aggregate_by_key(grams, counts)
        return pack_blocks(rows, self.shards_of(rows[:-1]))

    def sum_counts(self, parcels: pa.Table) -> pa.Table:
        rows = unpack_blocks(parcels, self.length + 1)
        return pack_shard(
            aggregate_by_key(rows[:-1], rows[-1]), parcels["shard"][0].as_py()
        )

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts[np.minimum(counts, len(self.discounts) - 1)]

    def entries(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack a shard into its count rows, their discounted probabilities, and its context rows."""
        counts = unpack_blocks(shard.filter(~pc.field("is_context")), self.length + 1)
        contexts = unpack_blocks(shard.filter(pc.field("is_context")), self.length + 1)
        return (
            counts,
            self.discounted(counts[-1])
            / contexts[-2, find_rows(contexts[:-2], counts[:-2])],
            contexts,
        )

    def from_head(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up n-grams in the broadcast head and return a match mask and the matched probabilities."""
        indices = find_rows(self.head.value[:-2], grams)
        return indices >= 0, self.head.value[-1, indices[indices >= 0]].view(np.float64)

    def _send_masses(
        self, counts: np.ndarray, suffix_probabilities: np.ndarray
    ) -> pa.Table:
        """Sum counts, discount mass and suffix probabilities per context, and emit the sums to each of its shards."""
        sums = aggregate_by_key(
            counts[:-2],
            counts[-1],
            counts[-1] - self.discounted(counts[-1]),
            suffix_probabilities,
        )
        first_shard_ids, n_splits = self._homes(sums[:-3])
        return pack_blocks(
            np.repeat(sums, n_splits, axis=1),
            concat_ranges(first_shard_ids, n_splits) % self.shards,
        )

    def masses_from_head(
        self, lower_order: NgramOrder | None, counts: np.ndarray
    ) -> pa.Table:
        """Emit masses for n-grams whose suffix is in the lower-order head. Unigrams back off to the unknown word."""
        if lower_order is None:
            return self._send_masses(counts, np.zeros(counts.shape[1]))
        in_head, suffix_probabilities = lower_order.from_head(counts[1:-1])
        return self._send_masses(counts[:, in_head], suffix_probabilities)

    def send_to_suffixes(self, lower_order: NgramOrder, counts: np.ndarray) -> pa.Table:
        unmatched = counts[:, ~lower_order.from_head(counts[1:-1])[0]]
        return pack_blocks(unmatched, lower_order.shards_of(unmatched[1:-1]))

    def masses_from_shard(
        self, lower_order: NgramOrder, suffix_requests: pa.Table, shard: pa.Table
    ) -> pa.Table:
        counts = unpack_blocks(suffix_requests, self.length + 1)
        suffixes, probabilities, _ = lower_order.entries(shard)
        return self._send_masses(
            counts, probabilities[find_rows(suffixes[:-1], counts[1:-1])]
        )

    def weigh_contexts(self, masses: pa.Table) -> pa.Table:
        """Compute each context's backoff weight: its leftover probability mass divided by the lower order's.

        If discounting reserves no mass, the denominator is incremented by 1 so that no text has zero probability.
        """
        rows = unpack_blocks(masses, self.length + 2)
        sums = aggregate_by_key(
            rows[:-3], rows[-3], rows[-2].view(np.float64), rows[-1].view(np.float64)
        )
        discount_mass = sums[-2].view(np.float64)
        suffix_mass = sums[-1].view(np.float64)
        denominators = sums[-3] + (discount_mass == 0)
        weights = (
            (discount_mass + (discount_mass == 0))
            / denominators
            / np.maximum(1 - suffix_mass, np.finfo(float).eps)
        )
        return pack_shard(
            np.vstack([sums[:-3], denominators, weights.view(np.int64)]),
            masses["shard"][0].as_py(),
        )

    def _send_costs(self, row_ids: np.ndarray, factors: np.ndarray) -> pa.Table:
        """Emit each text's partial cost, sharded by row id. Adjacent ids share a shard to keep blocks compact."""
        unique_row_ids, _, log_sums = aggregate_by_key(
            row_ids[None], np.ones(len(row_ids)), np.log10(factors)
        )
        rows = np.vstack(
            [
                unique_row_ids,
                np.rint(log_sums.view(np.float64) / -_COST_UNIT).astype(np.int64),
            ]
        )
        shard_ids = hash_rows(rows[:1] >> 8).view(np.int64) % (self.shards * self.lanes)
        return _as_messages(pack_blocks(rows, shard_ids), is_cost=True)

    def ask(self, row_ids: np.ndarray, grams: np.ndarray) -> pa.Table:
        """Emit costs for n-grams in the broadcast head and lookup requests for the rest."""
        in_head, probabilities = self.from_head(grams)
        unmatched = np.vstack([row_ids, grams]).compress(~in_head, axis=1)
        requests = _as_messages(
            pack_blocks(unmatched, self.shards_of(unmatched[1:])), is_cost=False
        )
        return pa.concat_tables(
            [requests, self._send_costs(row_ids[in_head], probabilities)]
        )

    def answer(
        self, lower_order: NgramOrder | None, messages: pa.Table, shard: pa.Table
    ) -> pa.Table:
        """Run one backoff step for this shard's lookup requests. Costs from earlier steps pass through.

        A seen n-gram gets its discounted probability. An unseen one gets its context's backoff weight (1 if the
        context is also unseen) times the lower-order probability of its suffix.
        """
        requests = unpack_blocks(messages.filter(~pc.field("is_cost")), self.length + 1)
        counts, probabilities, contexts = self.entries(shard)
        indices = find_rows(counts[:-1], requests[1:])
        unseen = requests[:, indices < 0]
        factors = np.append(probabilities, 0.0)[indices]
        factors[indices < 0] = np.append(contexts[-1].view(np.float64), 1.0)[
            find_rows(contexts[:-2], unseen[1:-1])
        ]
        responses = [
            messages.filter(pc.field("is_cost")).drop_columns("lane"),
            self._send_costs(requests[0], factors),
        ]
        return pa.concat_tables(
            responses
            if lower_order is None
            else [*responses, lower_order.ask(unseen[0], unseen[2:])]
        )


def _as_messages(parcels: pa.Table, is_cost: bool) -> pa.Table:
    return parcels.append_column("is_cost", pa.repeat(is_cost, parcels.num_rows))


def sum_costs(parcels: pa.Table) -> pa.Table:
    """Sum a shard's costs by row id and return each text's log10 probability."""
    rows = unpack_blocks(parcels, 2)
    row_ids, costs = aggregate_by_key(rows[:1], rows[1])
    return pa.table({"owner": row_ids, "score": costs * -_COST_UNIT})
