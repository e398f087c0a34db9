"""A batch of texts stored as a flat UTF-8 byte array, with vectorized word and line splitting."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    expand_ranges,
    segment_sums,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TextSpans:
    """Byte ranges in a batch of texts. Text ``i`` owns spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        blocks = sliding_uint64(self.data)
        sizes = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_spans = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_spans] - 1) >> 3
        span_idx = np.repeat(long_spans, tail_counts)
        byte_offsets = 8 * expand_ranges(1, tail_counts)
        tails = blocks[self.starts[span_idx] + byte_offsets]
        tails &= _LOW_BYTE_MASKS[np.minimum(sizes[span_idx] - byte_offsets, 8)]
        tails = mix64(tails + byte_offsets.view(np.uint64) * GOLDEN)
        hashes[long_spans] += np.add.reduceat(tails, sizes_to_offsets(tail_counts)[:-1])
        return mix64(hashes + sizes.view(np.uint64))

    def cut(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Extract the bytes from the start of each ``first`` span to the end of its ``last`` span."""
        sizes = self.ends[last] - self.starts[first]
        return Texts(
            self.data[expand_ranges(self.starts[first], sizes)], sizes_to_offsets(sizes)
        ).to_arrow()


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def keep(self, mask: np.ndarray) -> "Texts":
        """Return the texts with only the bytes selected by ``mask``."""
        return Texts(
            self.data[mask], sizes_to_offsets(segment_sums(mask, self.offsets))
        )

    def within(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes in an inclusive range of ASCII characters."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def opens_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 character."""
        return self.data & 0xC0 != 0x80

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != ord(" ")) & ~self.within("\t", "\r")

    def lower_ascii(self) -> "Texts":
        return Texts(self.data + self.within("A", "Z") * np.uint8(32), self.offsets)

    def words(self) -> TextSpans:
        return self.pieces(self.in_word())

    def pieces(self, mask: np.ndarray) -> TextSpans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_span = np.zeros(len(mask) + 1, bool)
        continues_span[1:-1] = mask[1:] & mask[:-1]
        continues_span[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_span[:-1])
        ends = np.flatnonzero(mask & ~continues_span[1:]) + 1
        return TextSpans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def iter_chunks(column: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    """Yield whole-row slices of a text or list column, about ``chunk_size`` bytes or items each."""
    if not len(column):
        return
    is_large_type = column.type in (pa.large_binary(), pa.large_string())
    starts = np.frombuffer(column.buffers()[1], np.int64 if is_large_type else np.int32)
    starts = starts[column.offset : column.offset + len(column)]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(starts // chunk_size)), len(column)]
    ):
        yield column[start:end]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
