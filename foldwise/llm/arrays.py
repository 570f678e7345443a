"""Array expressions over the words of a text, evaluated inside Spark's JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _with_later(values: Column, others: Column, steps: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine every value with the other one ``steps`` places on, as far as there is one."""
    n = F.greatest(F.size(others) - steps, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(others, F.lit(steps + 1), n), combine)


def shingle_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every ``size`` consecutive words; none if there are fewer words.

    The words' hashes are combined at doubled distances, each shifted by its place, so order
    counts. High bits are well mixed; low bits depend mostly on the first words.
    """
    def combined(hashes: Column, length: int) -> Column:
        if length == 1:
            return hashes
        half = 1 << ((length - 1).bit_length() - 1)
        rest = length - half
        mixed = lambda x, y: x.bitwiseXOR(F.shiftleft(y, half))
        if rest == half:
            return let(combined(hashes, half), lambda h: _with_later(h, h, half, mixed))
        return _with_later(combined(hashes, half), combined(hashes, rest), half, mixed)

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: combined(h, size))


def sliding_min(values: Column, window: int) -> Column:
    """The smallest of every ``window`` consecutive values, by doubling the windows."""
    if window == 1:
        return values
    half = (window + 1) // 2
    return let(sliding_min(values, half),
               lambda v: _with_later(v, v, window - half, lambda x, y: F.least(x, y)))
