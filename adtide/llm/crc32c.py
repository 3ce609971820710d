"""CRC-32C checksums of many byte strings at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

POLYNOMIAL = np.uint32(0x82F63B78)
CELL = 32


def _table() -> np.ndarray:
    """The checksum of each 16-bit value."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        table = (table >> 1) ^ np.where(table & 1, POLYNOMIAL, np.uint32(0))
    return table


def _opening() -> bytes:
    """The four bytes that turn a checksum of zero into the all-ones value that CRC-32C starts from."""
    x = 0xFFFFFFFF
    for _ in range(32):
        x = ((x ^ int(POLYNOMIAL)) << 1 | 1) if x >> 31 else x << 1
    return (x & 0xFFFFFFFF).to_bytes(4, "little")


TABLE = _table()
OPENING = _opening()


@lru_cache(maxsize=None)
def _skip_tables(level: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``CELL * 2**level`` zero bytes make of a checksum, by its lower and upper 16 bits."""
    one = np.uint32(1) << np.arange(32, dtype=np.uint32)
    if level == 0:
        for _ in range(CELL // 2):
            one = TABLE[one & 0xFFFF] ^ (one >> 16)
    else:
        one = _skip(_skip(one, level - 1), level - 1)
    halves = []
    for bits in (one[:16], one[16:]):
        table = np.zeros(1, np.uint32)
        for bit in bits:
            table = np.concatenate((table, table ^ bit))
        halves.append(table)
    return halves[0], halves[1]


def _skip(crc: np.ndarray, level: int) -> np.ndarray:
    low, high = _skip_tables(level)
    return low[crc & 0xFFFF] ^ high[crc >> 16]


def crc32c(records: list[bytes]) -> np.ndarray:
    """The CRC-32C of each record.

    Each record is cut into cells from its end on, with zeros before the first one. The cells' checksums are
    computed side by side, then joined in pairs until each record has one.
    """
    sizes = np.array([-(-(len(r) + 4) // CELL) for r in records], np.int64)
    padded = [x for r, n in zip(records, sizes.tolist()) for x in (bytes(n * CELL - len(r) - 4), OPENING, r)]
    words = np.frombuffer(b"".join(padded), "<u2").reshape(-1, CELL // 2)
    crc = np.zeros(len(words), np.uint32)
    for k in range(CELL // 2):
        crc = TABLE[(crc ^ words[:, k]) & 0xFFFF] ^ (crc >> 16)
    level = 0
    while sizes.max(initial=1) > 1:
        # A zero in front of records with an odd number of cells changes no checksum.
        starts = np.cumsum(sizes) - sizes
        crc = np.insert(crc, starts[sizes % 2 == 1], 0)
        sizes = (sizes + 1) // 2
        crc = _skip(crc[::2], level) ^ crc[1::2]
        level += 1
    return ~crc


def masked(crc: np.ndarray) -> np.ndarray:
    """Checksums as record files store them, so that a checksum over stored checksums stays sound."""
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)
