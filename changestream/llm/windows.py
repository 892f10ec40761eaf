"""Group the windows of a sequence by minimiser, with arrays over many texts at once.

A sequence is a text's words or bytes.  Each window of ``length`` consecutive
units has a minimiser, the smallest hash of the shorter runs of units in it.
Equal windows have equal minimisers, and neighbouring windows mostly share
theirs, so such a stretch of windows can travel as one string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
#: The inverse of BASE modulo 2**64.
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
#: Bytes of text that are held as arrays at once; a longer text is held alone.
SLICE = 1 << 20
#: Bytes from which on a word is hashed on its own.
LONG_WORD = 64
IS_WORD = np.array([b not in b" \t\n\v\f\r" for b in range(256)])

_powers = {base: np.ones(1, np.uint64) for base in (int(BASE), int(INVERSE))}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    known = _powers[int(base)]
    if len(known) < count:
        steps = np.full(max(count, SLICE + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.cumprod(steps)
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of all bits over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range of ``values`` that does not depend on where the range lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


class Texts(NamedTuple):
    """Texts end to end; ``bounds`` has the start of each and the end of the last."""

    data: np.ndarray
    bounds: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The batch in parts with about ``SLICE`` bytes of text each."""
    text = batch[column].cast(pa.large_binary())
    bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE, "right")) - 1)
        own = bounds[row : end + 1]
        yield batch.slice(row, end - row), Texts(data[own[0] : own[-1]], own - own[0])
        row = end


class Units(NamedTuple):
    """Units of many texts: where each lies in the data, its hash, and the first unit of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(texts: Texts) -> Units:
    """The words of the texts: runs of bytes other than ASCII white space."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = IS_WORD[texts.data]
    cut = np.zeros(len(texts.data) + 1, bool)
    cut[texts.bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    hashes = range_hashes(BYTE_VALUES[texts.data], starts, ends)
    # Different long words can be made to share a hash that is a sum of powers, whatever its base.
    for i in np.flatnonzero(ends - starts >= LONG_WORD):
        digest = hashlib.blake2b(texts.data[starts[i] : ends[i]].tobytes(), digest_size=8)
        hashes[i] = int.from_bytes(digest.digest(), "little")
    return Units(starts, ends, hashes, np.searchsorted(starts, texts.bounds))


def single_bytes(texts: Texts) -> Units:
    """Every byte of the texts as a unit."""
    at = np.arange(len(texts.data))
    return Units(at, at + 1, BYTE_VALUES[texts.data], texts.bounds)


def window_hashes(units: Units, length: int) -> np.ndarray:
    """The hash of every run of ``length`` units, also of those that reach across texts."""
    first = np.arange(max(0, len(units.hashes) - length + 1))
    return range_hashes(units.hashes, first, first + length)


def window_places(units: Units, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and first unit of every window of ``length`` units that lies in one text."""
    counts = np.maximum(np.diff(units.bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return text, np.arange(len(text)) + np.repeat(units.bounds[:-1] - np.cumsum(counts) + counts, counts)


class Stretches(NamedTuple):
    """Neighbouring windows with one minimiser: text, first unit, number of windows.

    ``recurs`` tells whether the minimiser lies in the stretch more than once,
    without which no two of its windows are equal.
    """

    minimiser: np.ndarray
    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    recurs: np.ndarray


def stretches(units: Units, length: int, part: int) -> Stretches:
    """Cut the windows of each text where the smallest hash of ``part`` units in them changes."""
    parts = least = window_hashes(units, part)
    width, reached = length - part + 1, 1
    while reached < width:
        step = min(reached, width - reached)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reached += step
    text, first = window_places(units, length)
    least = least[first]
    new = np.ones(len(first), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    minimiser, start, count = least[begins], first[begins], np.diff(np.append(begins, len(first)))
    inside, bounds = gather(parts, start, start + count + length - part)
    equal = np.concatenate([[0], np.cumsum(inside == np.repeat(minimiser, np.diff(bounds)))])
    recurs = np.diff(equal[bounds]) > 1
    return Stretches(minimiser.view(np.int64), text[begins], start, count, recurs)


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all ranges end to end, and the bounds of each in them."""
    lengths = ends - starts
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)], bounds


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow array of the byte strings between ``bounds``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def window_runs(chosen: np.ndarray, text: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What runs of chosen neighbouring windows cover: text, first unit and end of each run."""
    at = np.flatnonzero(chosen)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (text[at[1:]] != text[at[:-1]])
    begins = np.flatnonzero(new)
    lasts = np.append(begins[1:], len(at))[: len(begins)] - 1
    return text[at[begins]], first[at[begins]], first[at[lasts]] + length
