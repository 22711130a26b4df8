"""Many numbers on their way between tasks, as a few compressed rows instead of a row for each.

A parcel holds some columns of eight-byte numbers. Numbers that belong together are told by their ``part``, an
even share of all codes, so that parts stay small however often one code occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ingestkit.llm.word_scan import mixed


def sealed(*columns: np.ndarray) -> bytes:
    """The columns with bytes of equal place next to each other, where sorted or small numbers hardly differ."""
    planes = np.stack([column.view(np.uint8).reshape(-1, 8).T for column in columns])
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def opened(parcel: bytes, size: int, columns: int) -> np.ndarray:
    """One row of integers for each column of a parcel of ``size`` numbers; others are views of these."""
    planes = np.frombuffer(pa.decompress(parcel, 8 * columns * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 8, size).transpose(0, 2, 1)).view(np.int64)[..., 0]


def by_part(codes: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Part, size and parcel of the columns' numbers, dealt by ``codes`` and in their order within a part."""
    part = (mixed(codes) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    columns = [np.ascontiguousarray(column)[order] for column in columns]
    ends = np.cumsum(np.bincount(part, minlength=parts))
    for number in np.unique(part).tolist():
        inside = slice(ends[number - 1] if number else 0, ends[number])
        yield number, int(inside.stop - inside.start), sealed(*(column[inside] for column in columns))
