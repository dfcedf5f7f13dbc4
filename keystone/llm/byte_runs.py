"""Words of many texts at once, as numpy positions in their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are split into words at a time; one longer text is taken as a whole.
PIECE_BYTES = 8 << 20


def pieces(batch: pa.RecordBatch, text: str = "text", most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` bytes of text, at least one row each."""
    _, offsets = bytes_of(batch.column(text))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in a row, and where each text starts there, with the end of the last one."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text number) of every longest run of ``allowed`` bytes inside one text; ``allowed`` has a flag for each byte."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = allowed[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    seams = offsets[1:-1]
    seams = seams[(seams > 0) & (seams < len(data))]
    first[seams] = inside[1:-1][seams]
    last[seams - 1] = inside[1:-1][seams - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def expand(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``counts`` whole numbers from each of ``firsts`` on, in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - ends + counts, counts)


def binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Binary values of the given sizes that follow each other in ``data``."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes from each start to its end, as binary values."""
    return binaries(data[expand(starts, ends - starts)], ends - starts)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Binary values of ``counts`` words each, joined by one space; ``words`` numbers the words of all of them in a row."""
    sizes = ends[words] - starts[words] + 1
    out = np.append(data, np.uint8(32))[expand(starts[words], sizes)]
    after = np.cumsum(sizes)
    out[after - 1] = 32
    last = np.cumsum(counts)[counts > 0] - 1
    total = np.diff(np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(counts)])])
    return binaries(np.delete(out, after[last] - 1), total - (counts > 0))
