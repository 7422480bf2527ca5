"""An Elias-Fano encoded n-gram trie shard, stored as a file that can be queried in place.

Follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets" (2017). All operations are
vectorised, so a task can process queries in batches.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ienami.llm.ragged import lengths_to_offsets


@dataclass(frozen=True)
class PackedInts:
    """Bit-packed integers of `width` bits each (at most 56), followed by eight bytes of padding."""

    width: int
    data: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> "PackedInts":
        """Pack the lowest `width` bits of each value."""
        bits = np.unpackbits(
            values.astype("<i8").view(np.uint8).reshape(-1, 8),
            axis=1,
            count=width,
            bitorder="little",
        )
        return cls(width, np.pad(np.packbits(bits, bitorder="little"), (0, 8)))

    @cached_property
    def _aligned(self) -> np.ndarray:
        """Lazily unpack into the smallest integer dtype. Every eighth value has the same bit offset within a byte."""
        mask = (1 << self.width) - 1
        n_blocks = len(self.data) // self.width + 1 if self.width else 1
        padded = np.pad(self.data, (0, self.width + 8))
        values = np.empty((n_blocks, 8), np.min_scalar_type(-mask - 1))
        for i in range(8):
            byte_offset, bit_offset = divmod(i * self.width, 8)
            values[:, i] = (
                np.ndarray(n_blocks, "<i8", padded, byte_offset, (self.width,))
                >> bit_offset
                & mask
            )
        return values.ravel()

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._aligned.take(positions, mode="clip")


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence with the low bits stored verbatim and the high bits as unary-coded gaps."""

    low: PackedInts
    high: PackedInts

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, sorted array of non-negative integers."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        bits = np.zeros(len(values) + (values[-1] >> width) + 64, bool)
        bits[(values >> width) + np.arange(len(values))] = True
        return cls(
            PackedInts.of(values, width),
            PackedInts(1, np.packbits(bits, bitorder="little")),
        )

    @cached_property
    def _select(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's high part and each high part's first position. Built lazily and not persisted."""
        bits = np.unpackbits(self.high.data, bitorder="little").view(bool)
        ones = np.flatnonzero(bits)
        zeros = np.flatnonzero(~bits)
        high_parts = ones - np.arange(len(ones))
        bucket_starts = np.append(0, zeros - np.arange(len(zeros)))
        return high_parts.astype(np.int32), bucket_starts.astype(np.int32)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._select[0].take(positions).astype(np.int64) << self.low.width
            | self.low[positions]
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or the sequence length if there is none."""
        bucket_starts = self._select[1]
        bucket = np.minimum(targets >> self.low.width, len(bucket_starts) - 2)
        positions = bucket_starts.take(bucket).astype(np.int64)
        stop = bucket_starts[1:].take(bucket)
        # Sort queries by their number of binary search steps so that those active in each step form one slice.
        n_steps = np.frexp(stop - positions)[1].astype(np.uint8)
        order = np.argsort(n_steps, kind="stable")
        lower = positions.take(order) - 1
        stop = stop.take(order)
        target_low_bits = targets.take(order) & (1 << self.low.width) - 1
        for power, start in reversed(
            list(enumerate(np.bincount(n_steps).cumsum()[:-1]))
        ):
            probe = np.minimum(lower[start:] + (1 << power), stop[start:] - 1)
            lower[start:] += (probe - lower[start:]) * (
                self.low[probe] < target_low_bits[start:]
            )
        positions[order] = lower + 1
        return positions


@dataclass(frozen=True)
class Level:
    """The trie nodes at one depth, sorted by parent and token.

    `pointers` holds the start offset of each parent's children. `tokens` holds each node's token offset by the last
    value under the previous parent, which makes the whole level one ascending sequence. `codes` has one value per node.
    """

    pointers: EliasFano
    tokens: EliasFano
    codes: PackedInts

    @classmethod
    def of(
        cls, parents: np.ndarray, tokens: np.ndarray, codes: np.ndarray, n_parents: int
    ) -> "Level":
        """Encode distinct nodes that are already sorted by parent and token."""
        gaps = np.where(
            np.diff(parents, prepend=-1) > 0, tokens + 1, np.diff(tokens, prepend=0)
        )
        return cls(
            EliasFano.of(lengths_to_offsets(np.bincount(parents, minlength=n_parents))),
            EliasFano.of(lengths_to_offsets(gaps)),
            PackedInts.of(codes, int(codes.max(initial=0)).bit_length()),
        )

    def children(
        self, parents: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up (parent, token) pairs and return the indices of the matching pairs and of their child nodes."""
        stop = self.pointers[parents + 1]
        targets = self.tokens[self.pointers[parents]] + tokens + 1
        positions = np.minimum(self.tokens.successor(targets), stop)
        match_indices = np.flatnonzero(self.tokens[positions] == targets)
        return match_indices, positions[match_indices] - 1


def write_trie(levels: Sequence[Level], uri: str) -> None:
    """Write the levels to an Arrow file via a temporary path, so repeated attempts never expose a partial file."""
    packed_arrays = [
        packed
        for level in levels
        for packed in (
            level.pointers.low,
            level.pointers.high,
            level.tokens.low,
            level.tokens.high,
            level.codes,
        )
    ]
    table = pa.table(
        {
            "width": [packed.width for packed in packed_arrays],
            "data": [packed.data.tobytes() for packed in packed_arrays],
        }
    )
    filesystem, path = fs.FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write(table)
    filesystem.move(temp_path, path)


def open_trie(uri: str) -> list[Level]:
    """Load the levels of a stored trie. Locally mounted files are memory-mapped; others are fetched in one read."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if filesystem.type_name == "local"
        else filesystem.open_input_file(path)
    ) as source:
        table = pa.ipc.open_file(source).read_all()
    buffers = (np.frombuffer(data.as_buffer(), np.uint8) for data in table["data"])
    packed_arrays = map(PackedInts, table["width"].to_pylist(), buffers)
    return [
        Level(EliasFano(*arrays[:2]), EliasFano(*arrays[2:4]), arrays[4])
        for arrays in batched(packed_arrays, 5)
    ]
