"""Reading Arrow batches in steps of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Bytes of text taken at once; one longer text is a step of its own.
STEP_BYTES = 4 << 20


def text_steps(column: pa.Array, step_bytes: int = STEP_BYTES) -> Iterator[tuple[int, list[bytes | None]]]:
    """``(first row, texts)`` of a binary column, about ``step_bytes`` at a time."""
    start, size, texts = 0, 0, []
    for value in column:
        text = value.as_py()
        texts.append(text)
        size += len(text or b"")
        if size >= step_bytes:
            yield start, texts
            start, size, texts = start + len(texts), 0, []
    if texts:
        yield start, texts
