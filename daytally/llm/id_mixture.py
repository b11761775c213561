"""Adaptive model for the range coder: a mixture of order-0, order-1 and order-2 id predictions.

Ids map to slots by their low bits, and each slot holds the most recent id mapped to it. A slot's frequency is a
weighted sum of three predictions: its occurrence count (order 0), and whether it followed the last occurrence of
the current one-id context (order 1) or two-id context (order 2). Ids not held in a slot fall back to a uniform
range after the slots. The weights adapt to each order's recent hit rate.

Many independent streams (*lanes*) are modelled at once. The decoder must advance step by step (`IncrementalModel`).
The encoder has all ids up front, so it vectorises the same predictions over all steps (`compute_encoding_intervals`).
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

MAX_STEPS = 2**14
MAX_VOCABULARY = 2**22
TOTAL_BITS = 24
STEPS_PER_WEIGHT_UPDATE = 64

_SLOT_BITS = 10
_SLOTS = 1 << _SLOT_BITS
# The cumulative order-0 table is too expensive to update on every step, so it is rebuilt only at these steps.
_RECOUNT_STEPS = (0, 128, 512, 2048, 8192)


def fast_floor_divide(
    dividend: np.ndarray, divisor: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Floor-divide using doubles. Several times faster than integer division, and exact from 0 to 2**52."""
    return (dividend / divisor).astype(dtype)


class _MixtureWeights(NamedTuple):
    """Mixture weights. Order 0 assigns each slot a number of weight units (*shares*).

    Orders 1 and 2 add `bet_one` and `bet_two` shares to their predicted slots. `share` is the frequency per share,
    and `flat` is the frequency per id in the uniform fallback range, which starts at `slots_total`.
    """

    share: np.ndarray
    flat: np.ndarray
    bet_one: np.ndarray
    bet_two: np.ndarray
    slots_total: np.ndarray

    @classmethod
    def of(
        cls,
        decayed_counts: np.ndarray,
        total_shares: np.ndarray | int,
        vocabulary_size: np.ndarray | int,
    ) -> _MixtureWeights:
        """Weight orders 1 and 2 by their odds of a correct prediction, and order 0 by the slot hit rate."""
        steps = decayed_counts[0]
        slot_hits = decayed_counts[1]
        prediction_hits = decayed_counts[2:]
        odds = fast_floor_divide(
            1024 * (prediction_hits + 4), steps - prediction_hits + 64
        )
        # Leave headroom to round up the frequency of every share and id.
        mass = fast_floor_divide(
            1024 * (2**TOTAL_BITS - total_shares - vocabulary_size), 1024 + odds.sum(0)
        )
        known_mass = fast_floor_divide(mass * (slot_hits + 16), steps + 64)
        share_freq = fast_floor_divide(known_mass, total_shares) + 1
        fallback_freq = fast_floor_divide(mass - known_mass, vocabulary_size) + 1
        bonus_shares = fast_floor_divide(mass * odds >> 10, share_freq)
        return cls(
            *np.array(
                [
                    share_freq,
                    fallback_freq,
                    *bonus_shares,
                    share_freq * (total_shares + bonus_shares.sum(0)),
                ],
                np.int32,
            )
        )

    def interval(
        self, ids: np.ndarray, stats: _SlotStats
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's coding interval."""
        cum_shares = (
            stats.below
            + (self.bet_one & _negative_mask(stats.off_one))
            + (self.bet_two & _negative_mask(stats.off_two))
        )
        shares = (
            stats.shares
            + self.bet_one * (stats.off_one == 0)
            + self.bet_two * (stats.off_two == 0)
        )
        fallback_start = self.slots_total + self.flat * ids
        start = fallback_start + (
            (self.share * cum_shares - fallback_start) & stats.if_known
        )
        return start, self.flat + ((self.share * shares - self.flat) & stats.if_known)


class _SlotStats(NamedTuple):
    """State of an id's slot at the step where the id is coded.

    Attributes:
        if_known: bitmask that is set if the slot held this id.
        shares: the slot's order-0 shares.
        below: cumulative order-0 shares of the preceding slots.
        off_one: the slot predicted by order 1 minus the actual slot.
        off_two: the slot predicted by order 2 minus the actual slot.
    """

    if_known: np.ndarray
    shares: np.ndarray
    below: np.ndarray
    off_one: np.ndarray
    off_two: np.ndarray

    def outcomes(self) -> tuple[np.ndarray, ...]:
        return self.if_known != 0, self.off_one == 0, self.off_two == 0


def compute_encoding_intervals(ids: np.ndarray, vocabulary_size: int) -> np.ndarray:
    """Return each id's interval start and size. Lane length must be a multiple of `STEPS_PER_WEIGHT_UPDATE`."""
    lanes, steps = ids.shape
    slots = ids & (_SLOTS - 1)
    lane_start = np.arange(lanes)[:, None] * _SLOTS
    # Pad each lane with two leading zero ids as its initial context.
    padded_ids = np.zeros((lanes, steps + 3), np.int32)
    padded_ids[:, 2:-1] = ids
    high_bits = padded_ids >> _SLOT_BITS
    padded_slots = padded_ids & (_SLOTS - 1)
    slot_state = _last_value_by_context(
        padded_slots[:, 1:-1], (high_bits[:, 1:-1] + 1) << 16 | padded_slots[:, 2:]
    )
    known_mask = _negative_mask(
        ((slot_state[:, 1:] >> 16) ^ (high_bits[:, 2:-1] + 1)) - 1
    )
    order1_error = (slot_state[:, :-1] & 0xFFFF) - slots
    order2_error = (
        _last_value_by_context(
            _hash_pair_context(padded_slots[:, :-3], padded_slots[:, 1:-2]), slots
        )
        - slots
    )

    shares = np.empty_like(ids)
    cum_shares = np.empty_like(ids)
    total_shares = np.empty(steps, np.int64)
    for start, stop in pairwise(
        [*(step for step in _RECOUNT_STEPS if step < steps), steps]
    ):
        flat_indices = lane_start + slots[:, start:stop]
        shares[:, start:stop], cum_shares[:, start:stop] = (
            table.take(flat_indices)
            for table in _order_zero_frequencies(slots[:, :start])
        )
        total_shares[start:stop] = _total_shares(start)

    columns = known_mask, shares, cum_shares, order1_error, order2_error
    stats = _SlotStats(
        *(column.reshape(lanes, -1, STEPS_PER_WEIGHT_UPDATE) for column in columns)
    )
    outcome_counts = np.bitwise_count(
        np.packbits(stats.outcomes(), axis=-1).view(np.uint64)
    )[..., 0]
    decayed_counts = np.zeros(
        (len(outcome_counts) + 1, *outcome_counts.shape[1:]), np.int64
    )
    for window in range(1, outcome_counts.shape[-1]):
        decayed_counts[..., window] = _update_decayed_counts(
            decayed_counts[..., window - 1], outcome_counts[..., window - 1]
        )
    weights = _MixtureWeights.of(
        decayed_counts[..., None],
        total_shares[::STEPS_PER_WEIGHT_UPDATE, None],
        vocabulary_size,
    )
    return np.reshape(
        weights.interval(ids.reshape(stats.shares.shape), stats), (2, lanes, steps)
    )


class IncrementalModel:
    """Decoder-side model, updated incrementally as ids are decoded."""

    def __init__(self, vocabulary_sizes: np.ndarray) -> None:
        lanes = len(vocabulary_sizes)
        self._vocabulary_sizes = vocabulary_sizes
        self._last_ids = vocabulary_sizes.astype(np.int32) - 1
        self._lane_start = np.arange(lanes) * _SLOTS
        # A slot's four fields are packed so that one memory access reads them all: the high bits of its id, its
        # most recent successor slot, its order-0 shares, and the cumulative shares of the preceding slots.
        self._fields = np.full((lanes * _SLOTS, 4), -1, np.int16)
        self._fields[:, 1] = 0
        self._whole_slots, self._half_slots = (
            self._fields.view(dtype).ravel() for dtype in (np.int64, np.int32)
        )
        self._after_two = np.zeros(lanes * _SLOTS, np.int16)
        self._cell = self._context_two = self._lane_start
        self._slot = self._high_bits = self._guess_one = np.zeros(lanes, np.int32)
        self._history: list[np.ndarray] = []
        self._outcomes: list[tuple[np.ndarray, ...]] = []
        self._tallies = np.zeros((4, lanes), np.int64)

    def decode(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode each lane's cumulative frequency into an id and its interval's start and size."""
        if len(self._history) % STEPS_PER_WEIGHT_UPDATE == 0:
            self._adapt()
        weights = self._weights
        order1_pred = self._guess_one
        order2_pred = self._after_two.take(self._context_two)

        # Subtract any order-1 and order-2 bonus shares below the target to get an order-0 share index.
        share_index = fast_floor_divide(target, weights.share, np.int32)
        order1_start, order2_start = (
            self._below.take(self._lane_start + pred)
            for pred in (order1_pred, order2_pred)
        )
        order2_start = order2_start + weights.bet_one * (order1_start <= order2_start)
        share_index = np.maximum(
            np.minimum(share_index, order2_start), share_index - weights.bet_two
        )
        share_index = np.maximum(
            np.minimum(share_index, order1_start), share_index - weights.bet_one
        )
        fallback_offset = target - weights.slots_total
        known_mask = _negative_mask(fallback_offset)
        ids = np.minimum(
            fast_floor_divide(fallback_offset & ~known_mask, weights.flat, np.int32),
            self._last_ids,
        )
        ids |= (
            self._slot_of_share.take(self._first_share + (share_index & known_mask))
            & known_mask
        )

        cached_high_bits, self._guess_one, shares, cum_shares = self._move_to(
            ids & (_SLOTS - 1)
        )
        ids |= (cached_high_bits << _SLOT_BITS) & known_mask
        self._high_bits = ids >> _SLOT_BITS
        stats = _SlotStats(
            known_mask,
            shares,
            cum_shares,
            order1_pred - self._slot,
            order2_pred - self._slot,
        )
        self._outcomes.append(stats.outcomes())
        return ids, *weights.interval(ids, stats)

    def _move_to(self, slot: np.ndarray) -> np.ndarray:
        """Record `slot` as the successor of the current order-1 and order-2 contexts, and return its fields."""
        self._history.append(slot.astype(np.int16))
        self._half_slots[2 * self._cell] = (slot << 16) | self._high_bits
        self._after_two[self._context_two] = self._history[-1]
        self._context_two = self._lane_start + _hash_pair_context(self._slot, slot)
        self._slot, self._cell = slot, self._lane_start + slot
        return (
            self._whole_slots.take(self._cell)
            .view(np.int16)
            .reshape(-1, 4)
            .T.astype(np.int32, order="C")
        )

    def _adapt(self) -> None:
        lanes = len(self._lane_start)
        steps = len(self._history)
        if steps in _RECOUNT_STEPS:
            shares, self._below = _order_zero_frequencies(
                np.array(self._history, np.int16).reshape(steps, lanes).T.copy()
            )
            self._fields[:, 2], self._fields[:, 3] = shares, self._below
            self._slot_of_share = np.repeat(
                np.tile(np.arange(_SLOTS, dtype=np.int16), lanes), shares
            )
            self._first_share = np.arange(lanes) * _total_shares(steps)
        if steps:
            self._tallies = _update_decayed_counts(
                self._tallies, np.sum(self._outcomes, 0, np.uint8)
            )
            self._outcomes.clear()
        self._weights = _MixtureWeights.of(
            self._tallies, _total_shares(steps), self._vocabulary_sizes
        )


def _negative_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask with all 32 bits set for negative values. Masking is faster than multiplying by booleans."""
    return values >> 31


def _hash_pair_context(prev_slot: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (prev_slot * 773 + slot) & (_SLOTS - 1)


def _order_zero_frequencies(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's shares (2 * occurrences + 1) and their exclusive prefix sums, flattened lane by lane."""
    shares = (
        2
        * np.array(
            [np.bincount(slots, minlength=_SLOTS) for slots in history], np.int16
        )
        + 1
    )
    return shares.ravel(), (shares.cumsum(1, dtype=np.int16) - shares).ravel()


def _total_shares(steps: int) -> int:
    return _SLOTS + 2 * max(step for step in _RECOUNT_STEPS if step <= steps)


def _update_decayed_counts(
    decayed_counts: np.ndarray, outcome_counts: np.ndarray
) -> np.ndarray:
    """Decay the step and outcome counts by 25% and add the latest window. Counts are in units of 1/16."""
    updated = decayed_counts - (decayed_counts >> 2)
    updated[0] += 16 * STEPS_PER_WEIGHT_UPDATE
    updated[1:] += np.int64(16) * outcome_counts
    return updated


def _last_value_by_context(contexts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the value from the previous occurrence of each step's context in its lane, or 0 if there is none."""
    lanes, steps = contexts.shape
    sorted_keys = np.sort(contexts << 16 | np.arange(steps, dtype=np.int32))
    flat_indices = (sorted_keys & 0xFFFF) + np.arange(lanes)[:, None] * steps
    same_context_mask = _negative_mask(
        (sorted_keys[:, 1:] ^ sorted_keys[:, :-1]) - 0x10000
    )
    prev_values = np.zeros(lanes * steps, np.int32)
    prev_values[flat_indices[:, 1:].ravel()] = (
        values.take(flat_indices)[:, :-1] & same_context_mask
    ).ravel()
    return prev_values.reshape(lanes, steps)
