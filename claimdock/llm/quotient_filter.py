"""An immutable counting quotient filter (Pandey, Bender, Johnson and Patro, SIGMOD 2017).

A fingerprint's high bits (the quotient) select its home slot, and only the low bits (the remainder)
are stored. Remainders with the same quotient form a contiguous sorted run, shifted right on
collision with earlier runs. Two metadata bits per slot mark occupied quotients and run ends.
Fingerprints can therefore be decoded in order, so filters of any size can be merged losslessly,
like sorted lists.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from claimdock.llm.batches import run_starts, sum_by_key

MAX_LOAD = 0.95

_HEADER = "<BBQ"


@dataclass(frozen=True)
class CountingQuotientFilter:
    """Stores exact counts of unsigned fingerprints that are ``bits`` bits wide."""

    bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    has_counter: np.ndarray
    remainders: np.ndarray
    counters: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Self:
        """Build the smallest filter that fits the fingerprints, summing counts of duplicates."""
        fingerprints, counts = sum_by_key(fingerprints.astype(np.int64), counts)
        quotient_bits = min(bits, int(len(fingerprints) / MAX_LOAD).bit_length())
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        rank = np.arange(len(fingerprints))
        slots = np.maximum.accumulate(quotients - rank) + rank

        num_slots = max(2**quotient_bits, slots.max(initial=0) + 1)
        occupied, run_ends, has_counter = np.zeros((3, num_slots), dtype=bool)
        occupied[quotients] = True
        run_ends[slots[run_starts(quotients) - 1]] = True
        has_counter[slots] = counts > 1
        remainders = np.zeros(num_slots, dtype=np.int64)
        remainders[slots] = fingerprints & (2**remainder_bits - 1)
        counters = counts[counts > 1]
        return cls(
            bits, remainder_bits, occupied, run_ends, has_counter, remainders, counters
        )

    @classmethod
    def merge(cls, filters: Iterable[Self]) -> Self:
        """Merge the sorted entries of one or more filters into a new filter, summing counts."""
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters))
        )
        return cls.build(fingerprints, counts, filters[0].bits)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        lengths = ends - np.maximum(quotients, np.append(0, ends)[:-1])
        slots = np.arange(lengths.sum()) + np.repeat(ends - lengths.cumsum(), lengths)
        counts = np.ones(len(slots), dtype=np.int64)
        counts[self.has_counter[slots]] = self.counters
        return (
            np.repeat(quotients, lengths) << self.remainder_bits
            | self.remainders[slots],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialize three flag bits and a remainder per slot, plus a counter per repeated entry."""
        remainder_bytes = -(-self.remainder_bits // 8)
        sections = (
            np.packbits([self.occupied, self.run_ends, self.has_counter]),
            self.remainders.astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :remainder_bytes],
            self.counters.astype("<i8"),
        )
        header = struct.pack(
            _HEADER, self.bits, self.remainder_bits, len(self.remainders)
        )
        return header + b"".join(section.tobytes() for section in sections)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter written by :meth:`to_bytes`."""
        bits, remainder_bits, size = struct.unpack_from(_HEADER, data)
        width = -(-remainder_bits // 8)
        body = np.frombuffer(data, dtype=np.uint8, offset=struct.calcsize(_HEADER))
        flags, packed, counters = np.split(
            body, np.cumsum([-(-3 * size // 8), size * width])
        )
        remainders = np.zeros((size, 8), dtype=np.uint8)
        remainders[:, :width] = packed.reshape(size, width)
        flags = np.unpackbits(flags, count=3 * size).astype(bool).reshape(3, size)
        int_arrays = remainders.view("<i8").ravel(), counters.view("<i8")
        return cls(bits, remainder_bits, *flags, *int_arrays)
