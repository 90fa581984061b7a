"""Keyed permutation of the integers below an arbitrary bound, using a Feistel network with cycle walking.

Follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from collections.abc import Callable
from hashlib import blake2b
from math import isqrt
from typing import NamedTuple

NUM_ROUNDS = 10


class FeistelCipher(NamedTuple):
    """Tweakable cipher with a key of up to 64 bytes. Set `inverse` to apply the inverse permutation."""

    key: bytes
    inverse: bool = False

    def permute(
        self,
        value: int,
        size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Map a valid value below `size` to a valid value in that range. Each tweak selects a different permutation."""
        radix = isqrt(size - 1) + 1
        moduli = (-(-size // radix), radix)
        rounds, sign = (
            (range(NUM_ROUNDS)[::-1], -1) if self.inverse else (range(NUM_ROUNDS), 1)
        )
        keyed_hash = blake2b(f"{tweak} {size} ".encode(), key=self.key)
        halves = list(divmod(value, radix))
        while True:
            for round_index in rounds:
                side = round_index % 2
                round_hash = keyed_hash.copy()
                round_hash.update(b"%d %d" % (round_index, halves[1 - side]))
                halves[side] = (
                    halves[side] + sign * int.from_bytes(round_hash.digest())
                ) % moduli[side]
            value = halves[0] * radix + halves[1]
            if value < size and is_valid(value):
                return value
