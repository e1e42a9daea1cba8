"""Keyed permutation of an integer range, based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains"."""

import math
from hashlib import blake2b, shake_256

ROUNDS = 10


class Permutation:
    """Feistel network over `range(size)`. Each `tweak` gives an independent permutation for the same key."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        self._seed = blake2b(
            f"{size}:{tweak}".encode(), key=blake2b(key).digest()
        ).digest()

    def forward(self, number: int) -> int:
        return self._walk(number, range(ROUNDS), 1)

    def backward(self, number: int) -> int:
        return self._walk(number, range(ROUNDS - 1, -1, -1), -1)

    def rotate(self, number: int, steps: int) -> int:
        """Advance `number` by `steps` in the permuted order. Unlike `forward`, a single step has no fixed points."""
        return self.backward((self.forward(number) + steps) % self._size)

    def _walk(self, number: int, rounds: range, sign: int) -> int:
        """Cycle-walk: the network permutes an enclosing square domain, so reapply it until the result is in range."""
        digest_size = self._side.bit_length() // 8 + 16
        while True:
            halves = list(divmod(number, self._side))
            for round_idx in rounds:
                digest = shake_256(
                    b"%b%d:%d" % (self._seed, round_idx, halves[1 - round_idx % 2])
                ).digest(digest_size)
                halves[round_idx % 2] = (
                    halves[round_idx % 2] + sign * int.from_bytes(digest)
                ) % self._side
            if (number := halves[0] * self._side + halves[1]) < self._size:
                return number
