"""CRC-32C (Castagnoli) checksums with numpy, and the masked form that record files store."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# The reversed Castagnoli polynomial, and the constant added by the record format's mask.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
_BLOCK = 1024


@lru_cache(maxsize=1)
def _tables() -> np.ndarray:
    """Row k holds what each byte value adds to the checksum when k bytes follow it."""
    row = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        row = np.where(row & 1, (row >> 1) ^ np.uint32(POLYNOMIAL), row >> 1).astype(np.uint32)
    first, rows = row, [row]
    for _ in range(_BLOCK - 1):
        row = first[row & 0xFF] ^ (row >> 8)
        rows.append(row)
    return np.stack(rows)


@lru_cache(maxsize=1)
def _placed() -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """The flattened table, each block position's row in it, and the four rows that carry a checksum over a block."""
    tables = _tables()
    return tables.ravel(), np.arange(_BLOCK - 1, -1, -1, dtype=np.int64) * 256, [tables[_BLOCK - 1 - i].tolist() for i in range(4)]


def crc32c(data: bytes) -> int:
    """Unsigned CRC-32C. Bytes of a block add up independently, so each block is one table gather."""
    if len(data) < 16:
        table, value = _tables()[0], 0xFFFFFFFF
        for byte in data:
            value = int(table[(value ^ byte) & 0xFF]) ^ (value >> 8)
        return value ^ 0xFFFFFFFF
    flat, places, (a, b, c, d) = _placed()
    lead = -len(data) % _BLOCK  # zeros in front leave a zero checksum as it is
    padded = np.zeros(lead + len(data), np.uint8)
    padded[lead:] = np.frombuffer(data, np.uint8)
    padded[lead : lead + 4] ^= 0xFF
    value = 0
    for start in range(0, len(padded), _BLOCK * 64):
        rows = padded[start : start + _BLOCK * 64].reshape(-1, _BLOCK)
        for block in np.bitwise_xor.reduce(flat[rows + places], axis=1).tolist():
            value = a[value & 0xFF] ^ b[value >> 8 & 0xFF] ^ c[value >> 16 & 0xFF] ^ d[value >> 24] ^ block
    return value ^ 0xFFFFFFFF


def masked(checksum: int) -> int:
    """The stored form: rotated and offset, so that checksums of data holding checksums stay sound."""
    return (((checksum >> 15) | (checksum << 17)) + MASK_DELTA) & 0xFFFFFFFF
