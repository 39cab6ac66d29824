"""Store a token ID sequence as a wavelet matrix (Claude and Navarro, 2012) in a single compressed file.

Each ID is encoded as its frequency rank. Bit plane ``k`` holds bit ``k`` of every code, most significant first,
ordered by stably partitioning on each earlier plane, zeros before ones. Using rank and select on the planes,
accessing a token, counting an ID in a range and locating its occurrences each take one step per plane. Planes are
compressed in blocks, and a query decompresses only the blocks it reads.

File layout, little-endian: the header; the ID of each code (uint32); per plane, the count of set bits before each
block and in total (uint64); the block offsets, including the end offset (uint64); and the blocks as Zstandard frames.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import zstandard
from numpy.typing import ArrayLike

from delayflow.llm.arrays import sizes_to_offsets

BLOCK_BITS = 1 << 16

_MAGIC = b"WAVEMTX1"
# Header fields: magic bytes, sequence length, number of distinct IDs, bits per block.
_HEADER = struct.Struct("<8sQII")
_MAX_CACHED_BLOCKS = 64


def _plane_count(alphabet_size: int) -> int:
    return max(alphabet_size - 1, 1).bit_length()


def encode_matrix(ids: np.ndarray, block_bits: int = BLOCK_BITS) -> bytes:
    """Serialize token IDs to the wavelet matrix file format. The output is deterministic."""
    frequencies = np.bincount(ids)
    alphabet = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    id_to_code = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
    id_to_code[alphabet] = np.arange(len(alphabet))
    codes = id_to_code.take(ids)
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    ones_before, frames = [], []
    for shift in reversed(range(_plane_count(len(alphabet)))):
        zeros, ones = [], []
        for start in range(0, len(codes), block_bits):
            block = codes[start : start + block_bits]
            bits = block & (1 << shift) != 0
            frames.append(compressor.compress(np.packbits(bits)))
            zeros.append(block.compress(~bits))
            ones.append(block.compress(bits))
        ones_before.append(sizes_to_offsets(list(map(len, ones))))
        codes = np.concatenate([codes[:0], *zeros, *ones])
    directory = np.concatenate(
        [*ones_before, sizes_to_offsets([len(frame) for frame in frames])]
    )
    header = _HEADER.pack(_MAGIC, len(ids), len(alphabet), block_bits)
    return b"".join([header, alphabet.astype("<u4"), directory.astype("<u8"), *frames])


class WaveletMatrix:
    """A reader that queries an open, seekable file produced by :func:`encode_matrix`."""

    def __init__(self, file: BinaryIO):
        magic, self._length, alphabet_size, self._block_bits = _HEADER.unpack(
            file.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("Not a wavelet matrix file")
        self._planes, self._blocks = _plane_count(alphabet_size), -(
            -self._length // self._block_bits
        )
        self._alphabet = np.frombuffer(file.read(4 * alphabet_size), "<u4")
        counts = np.frombuffer(file.read(8 * self._planes * (self._blocks + 1)), "<i8")
        self._ones_before = counts.reshape(self._planes, -1)
        self._zeros = self._length - self._ones_before[:, -1]
        self._frame_borders = (
            np.frombuffer(file.read(8 * (self._planes * self._blocks + 1)), "<i8")
            + file.tell()
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._ones_within = lru_cache(_MAX_CACHED_BLOCKS)(
            lambda plane, block: sizes_to_offsets(self._bits(plane, block))
        )

    def __len__(self) -> int:
        return self._length

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's stable partition, from last to first."""
        codes = np.zeros(self._length, np.min_scalar_type(len(self._alphabet)))
        for plane in reversed(range(self._planes)):
            zeros = codes[: self._zeros[plane]]
            ones = codes[self._zeros[plane] :] | 1 << self._planes - 1 - plane
            codes = np.empty_like(codes)
            for block, ones_before in enumerate(self._ones_before[plane, :-1].tolist()):
                bits = self._bits(plane, block)
                start = block * self._block_bits
                for mask, source in (
                    (~bits, zeros[start - ones_before :]),
                    (bits, ones[ones_before:]),
                ):
                    indexes = np.flatnonzero(mask)
                    codes[start:][indexes] = source[: len(indexes)]
        return self._alphabet[codes]

    def access(self, positions: ArrayLike) -> np.ndarray:
        """Return the token IDs at the given positions."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= self._length)):
            raise IndexError("Position outside the sequence")
        codes = np.zeros_like(positions)
        for plane in range(self._planes):
            ranks = self._rank(plane, positions)
            bits = self._rank(plane, positions + 1) - ranks
            codes = codes << 1 | bits
            positions = np.where(bits, self._zeros[plane] + ranks, positions - ranks)
        return self._alphabet[codes]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token_id`` in ``[start, end)``."""
        lower, upper = self._descend(
            token_id, start, self._length if end is None else end
        )
        return max(upper - lower, 0)

    def occurrences(
        self, token_id: int, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the positions of ``token_id`` in ``[start, end)``, in ascending order."""
        positions = np.arange(
            *self._descend(token_id, start, self._length if end is None else end)
        )
        for plane, bit in reversed(list(enumerate(self._code_bits(token_id)))):
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def _code_bits(self, token_id: int) -> list[int]:
        """Return the token's code bit for each plane, or an empty list if the token does not occur."""
        codes = np.flatnonzero(self._alphabet == token_id).tolist()
        return [
            code >> shift & 1
            for code in codes
            for shift in reversed(range(self._planes))
        ]

    def _descend(self, token_id: int, start: int, end: int) -> list[int]:
        """Map the token's occurrences in ``[start, end)`` to a leaf-level range, where equal IDs are contiguous."""
        bits = self._code_bits(token_id)
        bounds = np.clip([start, end], 0, self._length if bits else 0)
        for plane, bit in enumerate(bits):
            ranks = self._rank(plane, bounds)
            bounds = self._zeros[plane] + ranks if bit else bounds - ranks
        return bounds.tolist()

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        ranks = np.empty_like(positions)
        for block, indexes in _group_indexes_by_value(
            np.minimum(positions // self._block_bits, self._blocks - 1)
        ):
            local_ranks = self._ones_within(plane, block)[
                positions[indexes] - block * self._block_bits
            ]
            ranks[indexes] = self._ones_before[plane, block] + local_ranks
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        ones = self._ones_before[plane, :-1]
        block_ranks = ones if bit else np.arange(self._blocks) * self._block_bits - ones
        positions = np.empty_like(ranks)
        for block, indexes in _group_indexes_by_value(
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ):
            ones = self._ones_within(plane, block)
            local_ranks = ones if bit else np.arange(len(ones)) - ones
            offsets = (
                np.searchsorted(
                    local_ranks, ranks[indexes] - block_ranks[block], side="right"
                )
                - 1
            )
            positions[indexes] = block * self._block_bits + offsets
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, end = self._frame_borders[plane * self._blocks + block :][:2].tolist()
        self._file.seek(start)
        packed = np.frombuffer(
            self._decompressor.decompress(self._file.read(end - start)), np.uint8
        )
        return np.unpackbits(
            packed, count=min(self._block_bits, self._length - block * self._block_bits)
        ).view(bool)


def _group_indexes_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a ``(value, indexes)`` pair for each distinct value."""
    order = np.argsort(values, kind="stable")
    distinct_values, group_starts = np.unique(values[order], return_index=True)
    return zip(distinct_values.tolist(), np.split(order, group_starts[1:]))
