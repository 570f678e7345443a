"""Keyed, partitioning-independent random draws.

``rand(seed)`` depends on how rows are spread over partitions, so every random
choice here is a hash of a purpose string and the row key instead: the first
8 hex digits of the MD5 of ``'<seed>:<purpose>:<key>'`` read as an unsigned
32-bit number and divided by 2^32.  The same draw is reproducible in SQL
engines that have ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_col(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def hash_number(*parts) -> Column:
    """Uniform whole number below 2^32 from the concatenation of ``parts``.

    Strings are literal text; Columns are cast to their decimal string.
    """
    text = F.concat(*[_as_col(p) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def unit_hash(*parts) -> Column:
    """Uniform draw in [0, 1) from the concatenation of ``parts`` (see ``hash_number``)."""
    return hash_number(*parts).cast("double") / F.lit(TWO_POW_32)
