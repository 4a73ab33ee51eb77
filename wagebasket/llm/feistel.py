"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

The digits at even and odd positions form the two halves of a Feistel network. Each round shifts the
digits of one half, modulo their radix, by values derived with SHA-256 from the key and the other
half. Every round is invertible, so the network is a permutation of exactly the given domain.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

from wagebasket.llm.expressions import let

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by `key`. Set `inverse` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radixes: Column, tweak: Column) -> Column:
        """Map an integer array with `0 <= digits[i] < radixes[i]` to an array in the same domain.

        Different values of the string `tweak` give independent permutations.
        """
        last_round = _ROUNDS - 1
        rounds = sequence(
            *map(lit, (last_round, 0) if self.inverse else (0, last_round))
        )
        sign = -1 if self.inverse else 1

        def apply_round(state: Column, round_index: Column) -> Column:
            fixed_half = F.filter(
                state.value, lambda _, index: (index + round_index) % 2 == 1
            )
            inputs = concat(array(round_index), state.radix, fixed_half).cast(
                "array<string>"
            )
            seed = sha2(concat_ws("|", lit(self.key), tweak, inputs), 256)

            def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
                digest = sha2(concat(seed, index.cast("string")), 256)
                shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
                value = pmod(digit.value + sign * shift, digit.radix).cast("int")
                is_fixed = (index + round_index) % 2 == 1
                return when(is_fixed, digit).otherwise(digit.withField("value", value))

            return let(
                seed,
                lambda seed: transform(state, lambda d, i: shift_digit(seed, d, i)),
            )

        initial_state = arrays_zip(digits, radixes).cast(
            "array<struct<value: int, radix: int>>"
        )
        return aggregate(rounds, initial_state, apply_round).value
