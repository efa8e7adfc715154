"""A keyed permutation of an integer range of any size, using a Feistel network with cycle walking.

Based on Black and Rogaway, "Ciphers with arbitrary finite domains", 2002. This is not a certified
FF1 implementation.
"""

import hashlib
import hmac
from collections.abc import Callable
from math import isqrt

ROUNDS = 10


class Permutation:
    """Permutes ``range(size)``. Different tweaks give unrelated permutations under one key."""

    def __init__(self, key: bytes, size: int, tweak: str) -> None:
        self._size = size
        self._half = isqrt(size - 1) + 1
        self._key = hmac.digest(key, f"{size:x}:{tweak}".encode(), "sha256")

    def step(self, value: int, steps: int) -> int:
        """Advance ``value`` by ``steps`` positions in a secret cyclic ordering of the domain.

        Unlike plain encryption, a single step has no fixed points unless the domain has only one
        value. Negating ``steps`` inverts the operation.
        """
        position = self._walk(self._encrypt, value)
        return self._walk(self._decrypt, (position + steps) % self._size)

    def _walk(self, cipher: Callable[[int], int], value: int) -> int:
        """Cycle-walk until the value is in range; the cipher's domain is rounded up to a square."""
        value = cipher(value)
        while value >= self._size:
            value = cipher(value)
        return value

    def _encrypt(self, value: int) -> int:
        left, right = divmod(value, self._half)
        for round_idx in range(ROUNDS):
            left, right = right, (left + self._noise(round_idx, right)) % self._half
        return left * self._half + right

    def _decrypt(self, value: int) -> int:
        left, right = divmod(value, self._half)
        for round_idx in reversed(range(ROUNDS)):
            left, right = (right - self._noise(round_idx, left)) % self._half, left
        return left * self._half + right

    def _noise(self, round_idx: int, half_block: int) -> int:
        stream = hashlib.shake_256(self._key + f"{round_idx}:{half_block:x}".encode())
        return int.from_bytes(stream.digest(self._half.bit_length() // 8 + 16))
