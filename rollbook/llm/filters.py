"""Filters of fixed size that tell which keys a table may hold.

A filter travels with the tasks whatever the size of the table. It never misses a key. The fuller it
is, the more other keys it lets through, so what passes must be right to pass, only superfluous.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of a filter (16 MB), set in slices.
FILTER_BITS = 1 << 27
SLICE_BITS = 1 << 21


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each key, from its low and its high half."""
    mask = np.uint64(FILTER_BITS - 1)
    return keys & mask, (keys >> np.uint64(32)) & mask


def _set_bits(table: pa.Table) -> pa.Table:
    slots = table.column("slot").to_numpy()
    bits = np.zeros(SLICE_BITS, dtype=bool)
    bits[slots % SLICE_BITS] = True
    packed = np.packbits(bits, bitorder="little").tobytes()
    return pa.table({"slice": pa.array([int(slots[0]) // SLICE_BITS]), "bits": pa.array([packed])})


def key_filter(keys: DataFrame) -> np.ndarray:
    """A filter of the keys in the only column of ``keys``: longs whose bits are evenly spread."""
    key = F.col(keys.columns[0])
    both = F.array(key, F.shiftrightunsigned(key, 32))
    slots = keys.select(F.explode(both).alias("key")).select(
        F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1).cast("long")).alias("slot")
    )
    slices = (
        slots.distinct()
        .groupBy(F.floor(F.col("slot") / SLICE_BITS))
        .applyInArrow(_set_bits, "slice long, bits binary")
    )
    found = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    size = SLICE_BITS // 8
    for k, bits in slices.collect():
        found[k * size : (k + 1) * size] = np.frombuffer(bits, dtype=np.uint8)
    return found


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each of the keys (unsigned 64-bit integers)."""
    result = np.ones(keys.size, dtype=bool)
    for slots in _slots(keys):
        byte = bits[(slots >> np.uint64(3)).astype(np.int64)]
        result &= (byte >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return result
