"""Repeatable samples: rows are drawn by a hash, so file layout and reruns don't matter."""

from __future__ import annotations


def hash_limit(wanted: int, total: int) -> int:
    """The greatest 64-bit hash of a row to draw, so that about `wanted` of `total` rows are drawn.

    The hash space is wide enough for tables of any length.
    """
    return (min(wanted, total) * 2 ** 64 // total if total else 2 ** 64) - 2 ** 63 - 1
