"""Merge the Burrows-Wheeler transforms of shards without sorting their suffixes together.

Every shard is sorted on its own.  Their merged order starts as one shard after
the other and is refined in turns: taking the entries by the bytes before them,
in a stable way, puts them in order of ever longer prefixes.  Entries that are
still in one block after enough turns have that much text in common.
"""

from __future__ import annotations

import math

import numpy as np

#: The most bytes that a turn adds to the prefixes that entries are ordered by.
STEP = 8


def sorted_rotations(rank: np.ndarray, known: int, depth: int) -> np.ndarray:
    """Starts of the rotations of a shard in order of at least their first ``depth`` bytes.

    ``rank`` has the order of their first ``known`` bytes.
    """
    while True:
        rank = rank * (rank.max() + 1) + np.roll(rank, -known)
        known *= 2
        order = np.argsort(rank)
        if known >= depth:
            return order
        ordered = rank[order]
        rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))


def symbol_ranks(shards: list[np.ndarray], step: int) -> list[np.ndarray]:
    """The order, among all shards, of the ``step`` bytes from each place on; 1, 2, 4 or 8 of them."""
    symbols = [shard.astype(np.uint64) for shard in shards]
    known = 1
    while known < step:
        symbols = [part << np.uint64(8 * known) | np.roll(part, -known) for part in symbols]
        known *= 2
    ranks = np.unique(np.concatenate(symbols), return_inverse=True)[1]
    return np.split(ranks, np.cumsum([len(shard) for shard in shards])[:-1])


def stable_order(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The stable order of numbers given by their lower and upper 16 bits."""
    order = np.argsort(low, kind="stable")
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def common_blocks(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all rotations, in the shards end to end, and the block of each.

    Two rotations are in one block if and only if their first ``depth`` bytes
    are equal.
    """
    step = math.gcd(depth, STEP)
    offsets = np.concatenate([[0], np.cumsum([len(shard) for shard in shards])])
    ranks = symbol_ranks(shards, step)
    orders = [sorted_rotations(rank, step, depth) for rank in ranks]
    # The transform: the bytes before each rotation of a shard, in its order.
    before = np.concatenate([np.roll(rank, step)[order] for rank, order in zip(ranks, orders, strict=True)]).astype(np.uint32)
    low, high = before.astype(np.uint16), (before >> np.uint32(16)).astype(np.uint16)
    # Where each entry goes within its shard when it is taken by the bytes before it.
    moves = np.empty(len(before), np.int32)
    for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
        moves[begin + stable_order(low[begin:end], high[begin:end])] = np.arange(begin, end)
    entry = np.arange(len(before), dtype=np.int32)
    new = np.zeros(len(before), bool)
    new[0] = True
    block = np.zeros(len(before), np.int32)
    count = 1
    for _ in range(0, depth, step):
        turn = stable_order(low[entry], high[entry])
        block, entry = block[turn], entry[turn]
        symbols, entry = before[entry], moves[entry]
        new[1:] = (symbols[1:] != symbols[:-1]) | (block[1:] != block[:-1])
        block = np.cumsum(new, dtype=np.int32)
        if block[-1] == count:
            break
        count = block[-1]
    starts = np.concatenate([order + offset for order, offset in zip(orders, offsets, strict=False)])
    return starts[entry], block
