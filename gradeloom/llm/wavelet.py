"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence of ids stored as one bit plane per id bit.

The first plane holds the most significant bit of every id. The ids are then stably partitioned on that
bit, zeros first, and the next plane holds their next bit. Bit ranks map a position from one plane to the
next, so access, rank and select queries take a few operations per plane, without decoding the sequence.
"""

from collections.abc import Iterator, Sequence

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS

# Ids are partitioned in chunks of this size to keep the working arrays in the CPU cache.
_CHUNK_SIZE = 1 << 14


class BitPlane:
    """Packed bit vector (LSB first) with a cumulative popcount per 512-bit block, a 1/16 space overhead."""

    def __init__(self, packed: bytes, length: int):
        self.packed = packed
        self.length = length
        self.blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(self.blocks).sum(axis=1, dtype=np.uint32)
        self.ones_before = np.cumsum(popcounts, dtype=np.uint32) - popcounts
        self.zeros = length - int(popcounts.sum())

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        n_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(n_bytes, b"\0"),
            len(bits),
        )

    def unpack(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_idx, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        prefix_bits = self.blocks[block_idx] << (64 - prefix_lengths).astype(np.uint64)
        return self.ones_before[block_idx] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ordinals``."""
        block_ranks = (
            self.ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self.blocks)) - self.ones_before
        )
        block_idx = block_ranks.searchsorted(ordinals, "right") - 1
        words = self.blocks[block_idx] if bit else ~self.blocks[block_idx]
        popcounts = np.bitwise_count(words).astype(np.int64)
        is_skipped = (
            popcounts.cumsum(axis=1) <= (ordinals - block_ranks[block_idx])[:, None]
        )
        word_idx = is_skipped.sum(axis=1)
        remaining = (
            ordinals - block_ranks[block_idx] - (popcounts * is_skipped).sum(axis=1)
        )
        word_bytes = (
            words[np.arange(len(word_idx)), word_idx].view(np.uint8).reshape(-1, 8)
        )
        cumulative_ones = np.unpackbits(word_bytes, axis=1, bitorder="little").cumsum(
            axis=1, dtype=np.uint8
        )
        return (
            block_idx * _BLOCK_BITS
            + word_idx * 64
            + (cumulative_ones <= remaining[:, None]).sum(axis=1)
        )

    def down(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions in this plane to positions in the next plane, given the bit value at each."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


def _iter_partition_moves(
    bits: np.ndarray, n_zeros: int
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield a plane's stable partition as (source chunk, indices in the chunk, destination slice) per bit value."""
    cursors = [0, n_zeros]
    for chunk_start in range(0, len(bits), _CHUNK_SIZE):
        chunk = slice(chunk_start, chunk_start + _CHUNK_SIZE)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            (indices,) = mask.nonzero()
            yield chunk, indices, slice(cursors[bit], cursors[bit] + len(indices))
            cursors[bit] += len(indices)


class WaveletMatrix:
    """A sequence of fewer than 2**32 ids of up to 32 bits each. Positions are zero-based integer arrays."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = planes

    @classmethod
    def of(cls, ids: np.ndarray, id_bits: int) -> "WaveletMatrix":
        planes = []
        for shift in reversed(range(id_bits)):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            if shift:
                source_ids, ids = ids, np.empty_like(ids)
                for chunk, indices, dest in _iter_partition_moves(
                    bits, planes[-1].zeros
                ):
                    source_ids[chunk].take(indices, out=ids[dest], mode="clip")
        return cls(planes)

    def unpack(self) -> np.ndarray:
        """Decode all ids in their original order by inverting each partition, starting from the last plane."""
        ids = (
            self.planes[-1]
            .unpack()
            .astype(np.uint16 if len(self.planes) <= 16 else np.uint32)
        )
        for shift, plane in enumerate(reversed(self.planes[:-1]), 1):
            partitioned_ids, ids = ids, np.empty_like(ids)
            partitioned_ids[plane.zeros :] |= 1 << shift
            for chunk, indices, dest in _iter_partition_moves(
                plane.unpack(), plane.zeros
            ):
                ids[chunk][indices] = partitioned_ids[dest]
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = plane.down(bits, positions)
        return ids

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of ``token`` before each position."""
        if not 0 <= token < 1 << len(self.planes):
            return np.zeros(len(positions), np.int64)
        return self._descend(token, positions) - self._descend(token, np.array([0]))

    def count(self, token: int) -> int:
        """Return the total number of occurrences of ``token``."""
        return int(self.rank(token, np.array([self.planes[0].length]))[0])

    def select(self, token: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``token`` for each zero-based k. Each occurrence must exist."""
        positions = self._descend(token, np.array([0])) + ordinals
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, shift in zip(self.planes, reversed(range(len(self.planes)))):
            positions = plane.down(token >> shift & 1, positions)
        return positions
