"""Documents rewritten so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix, and the middle moves to the end
behind a marker.  Cuts count code points, while texts are stored as UTF-8 bytes.
A learned index leads from one to the other: straight lines give the byte at
which each code point begins, off by a bounded number of bytes, and what each
line is off by is stored, so that a cut is looked up exactly in constant space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.llm.words import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20  # of the texts that are cut

MAX_ERROR = 127  # bytes; what is left fits into one signed byte
BLOCK_BYTES = 1 << 16


class BoundaryIndex:
    """The byte offsets at which code points begin, as line segments and residuals."""

    def __init__(self, data: np.ndarray):
        lines, residuals, rank = [], [], 0
        for block in range(0, len(data), BLOCK_BYTES):
            starts = block + np.flatnonzero((data[block:block + BLOCK_BYTES] & 0xC0) != 0x80)
            todo = [(0, len(starts))] if len(starts) else []
            while todo:
                low, high = todo.pop()
                first, rise, run = int(starts[low]), int(starts[high - 1] - starts[low]), max(high - low - 1, 1)
                off = starts[low:high] - first - np.arange(high - low) * rise // run
                if np.abs(off).max() > MAX_ERROR:
                    middle = (low + high) // 2
                    todo += [(middle, high), (low, middle)]  # the left half is next
                    continue
                lines.append((rank + low, first, rise, run))
                residuals.append(off.astype(np.int8))
            rank += len(starts)
        lines.append((rank, len(data), 0, 1))  # the end of the last code point
        residuals.append(np.zeros(1, np.int8))
        self.rank, self.first, self.rise, self.run = np.array(lines, dtype=np.int64).T
        self.residuals = np.concatenate(residuals)

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        """Where the code points with these numbers, counted from 0, begin."""
        line = np.searchsorted(self.rank, ranks, side="right") - 1
        guess = self.first[line] + (ranks - self.rank[line]) * self.rise[line] // self.run[line]
        return guess + self.residuals[ranks]


def cut_plan(doc_id: Column, text: Column) -> list[Column]:
    """``n, form, prefix_chars, middle_chars``: how a text is cut, drawn from its id alone."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4))
    n = F.length(text).cast("long")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    whole = (n == 0) | marked | (h3 % 100 >= 100 - PLAIN_PERCENT)
    form = (F.when(whole, PLAIN).when(h4 % 100 < SUFFIX_FIRST_PERCENT, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    one, other = h1 % (n + 1), h2 % (n + 1)
    return [n.alias("n"), form.alias("form"), F.when(~whole, F.least(one, other)).alias("prefix_chars"),
            F.when(~whole, F.abs(one - other)).alias("middle_chars")]


def _rearranged(batch: pa.RecordBatch) -> pa.Array:
    data, offsets = text_bytes(batch.column("text"))
    raw, n = data.tobytes(), batch.column("n").to_numpy()
    begins = np.cumsum(n) - n
    prefix, middle = (pc.fill_null(batch.column(c), 0).to_numpy() for c in ("prefix_chars", "middle_chars"))
    index = BoundaryIndex(data)
    cuts = np.column_stack([offsets[:-1], index(begins + prefix), index(begins + prefix + middle), offsets[1:]])
    texts = []
    for form, (a, b, c, d) in zip(batch.column("form").to_pylist(), cuts.tolist()):
        if form == PLAIN:
            texts.append(raw[a:d])
        elif form == PREFIX_FIRST:
            texts.append(b"".join((PREFIX.encode(), raw[a:b], SUFFIX.encode(), raw[c:d], MIDDLE.encode(), raw[b:c])))
        else:
            texts.append(b"".join((SUFFIX.encode(), raw[c:d], PREFIX.encode(), raw[a:b], MIDDLE.encode(), raw[b:c])))
    return pa.array(texts, pa.binary()).cast(pa.string())


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``doc_id, text``.

    ``output`` is the whole text: as it is (``plain``), or cut in three with the
    middle last, after prefix and suffix (``psm``) or suffix and prefix
    (``spm``).  Lengths count code points.  Empty texts, null ones included, and
    texts that hold a marker stay plain.  The cuts depend on the id and the length
    alone: repeated rows give equal outputs, and rows without an id are cut
    alike.  An empty table gives no rows; other columns are ignored.  A long text
    needs a few times its own size in memory.
    """
    text = F.coalesce("text", F.lit(""))
    planned = docs.select("doc_id", text.alias("text"), *cut_plan(F.col("doc_id"), text))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], _rearranged(batch)], [*kept, "output"])

    fields = [f for f in planned.schema.fields if f.name != "text"]
    return planned.mapInArrow(rearrange, T.StructType([*fields, T.StructField("output", T.StringType())]))


def original(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
            .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1]))
            .otherwise(output))
