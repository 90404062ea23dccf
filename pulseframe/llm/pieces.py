"""Texts of an Arrow column in pieces of bounded size, however long one text is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pulseframe.llm.words import SPACE, text_bytes

PIECE_BYTES = 1_000_000


def _after_space(data: np.ndarray, at: int, end: int) -> int:
    """The first position from ``at`` on that follows white space, or ``end``."""
    step = 1 << 12
    while at < end:
        found = np.flatnonzero(SPACE[data[at:min(at + step, end)]])
        if len(found):
            return at + int(found[0]) + 1
        at, step = at + step, 2 * step
    return end


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``row, data, offsets`` of consecutive texts with about ``limit`` bytes together.

    The texts of a piece are rows ``row``, ``row + 1`` and so on of the column; a
    null counts as an empty text.  A longer text comes alone, in several pieces
    that end after white space, so no word is cut.
    """
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        if end > row:
            yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
            row = end
            continue
        at, stop = int(offsets[row]), int(offsets[row + 1])
        while at < stop:
            cut = _after_space(data, min(at + limit, stop), stop)
            yield row, data[at:cut], np.array([0, cut - at])
            at = cut
        row += 1
