"""Vectorised hashes of words, word windows and byte windows in NumPy.

A window's hash comes from prefix sums of a polynomial modulo 2**64 and a final
mix, so all windows of a text cost the same whatever their length.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, 1 << 16)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)


class Sequence:
    """Hashes of any span of a sequence of numbers."""

    def __init__(self, units: np.ndarray):
        _grow(len(units) + 1)
        self._sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum((units.astype(np.uint64) + np.uint64(1)) * _powers[: len(units)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self._sums[stops] - self._sums[starts]) * _inverses[starts] + (stops - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """One hash for every start of a window; empty when the sequence is shorter."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * _inverses[:n] + np.uint64(length))


def words(text: bytes, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, stops and hashes of the words of a text: runs of bytes other than space and 0x09 to 0x0D."""
    data = np.frombuffer(text, np.uint8)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.diff(inside)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return starts, stops, Sequence(data).spans(starts, stops)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every `width` neighbours, by doubling."""
    if len(values) < width:
        return values[:0]
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` places lie in a window that begins at one of `starts`."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0
