"""A 64-bit text digest that can be combined from chunk digests, regardless of chunk boundaries.

A CRC is a polynomial hash over GF(2): each chunk contributes its own CRC multiplied by x^n, where n
is the number of bits after it. The digest packs two CRCs: of the raw bytes and of their hex form.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The CRC-32 polynomial and x^8, both in reflected form (lowest power in the highest bit).
_POLYNOMIAL = 0xEDB88320
_ONE_BYTE_SHIFT = 0x00800000


def text_digest(column: str) -> Column:
    """Compute the 64-bit digest of a string column."""
    return expr(
        f"shiftleft(crc32(binary({column})), 32) | crc32(binary(hex({column})))"
    )


def digest_contribution(digest: str, bytes_after: str) -> Column:
    """Return a chunk's contribution to the full `text_digest`, to be combined with `bit_xor`."""
    high = _shift_crc_sql(f"shiftrightunsigned({digest}, 32)", bytes_after)
    low = _shift_crc_sql(f"{digest} & {2**32 - 1}L", f"2 * {bytes_after}")
    return expr(f"shiftleft({high}, 32) | {low}")


def _shift_crc_sql(crc: str, num_bytes: str) -> str:
    """Build SQL that multiplies `crc` by x^(8 * `num_bytes`), using exponentiation by squaring."""
    squares = accumulate(
        range(62), lambda power, _: _square_polynomial(power), initial=_ONE_BYTE_SHIFT
    )
    factors = (
        f"filter(array{tuple(squares)}, (square, bit) -> getbit({num_bytes}, bit) = 1)"
    )
    times_x = f"shiftright(product, 1) ^ ((product & 1) * {_POLYNOMIAL}L)"
    step = f"(product, bit) -> {times_x} ^ (getbit(factor, bit) * crc)"
    return f"aggregate({factors}, {crc}, (crc, factor) -> aggregate(sequence(0, 31), 0L, {step}))"


def _square_polynomial(poly: int) -> int:
    product = 0
    for bit in range(32):
        product = (
            (product >> 1) ^ ((product & 1) * _POLYNOMIAL) ^ ((poly >> bit & 1) * poly)
        )
    return product
