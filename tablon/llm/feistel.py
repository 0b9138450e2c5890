"""A keyed permutation of the integers in ``[0, bound)``, for any bound."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

Symbol = TypeVar("Symbol")

_ROUNDS = 12


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network on two halves of size about ``sqrt(bound)``, with cycle walking (Black and Rogaway, 2002).

    Each ``tweak`` selects an independent permutation. Set ``inverse`` to apply the inverse permutations.
    """

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(
        self,
        value: int,
        bound: int,
        tweak: str,
        is_allowed: Callable[[int], bool] | None = None,
    ) -> int:
        """Permute ``value`` within ``[0, bound)``, optionally restricted to values that satisfy ``is_allowed``."""
        left_size = math.isqrt(bound - 1) + 1
        sizes = (left_size, -(-bound // left_size))
        width = left_size.bit_length() // 8 + 1
        keyed_hasher = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}:{bound:x}:".encode()
        )
        direction = -1 if self.inverse else 1
        while True:
            halves = list(divmod(value, sizes[1]))
            for round_index in range(_ROUNDS)[::direction]:
                side = round_index % 2
                hasher = keyed_hasher.copy()
                hasher.update(
                    bytes([round_index]) + halves[1 - side].to_bytes(width, "big")
                )
                halves[side] = (
                    halves[side]
                    + direction * int.from_bytes(hasher.digest(width + 8), "big")
                ) % sizes[side]
            value = halves[0] * sizes[1] + halves[1]
            if value < bound and (is_allowed is None or is_allowed(value)):
                return value

    def permute_symbols(
        self,
        symbols: Sequence[Symbol],
        alphabets: Sequence[Sequence[Symbol]],
        tweak: str,
    ) -> list[Symbol]:
        """Apply a format-preserving permutation to a sequence, so that each position keeps its alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
