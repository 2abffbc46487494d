"""Cutting batches of texts into parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

PART_BYTES = 2_000_000
BATCH_ROWS = 1000


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``BATCH_ROWS`` at a time, so that few texts are Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def in_parts(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive parts of at most ``PART_BYTES`` bytes, or one longer text, so that word lists stay small."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > PART_BYTES:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
