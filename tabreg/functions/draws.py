"""Seeded uniform values in [0, 1), derived from row content and independent of partitioning and row order.

``rand`` and ``randomSplit`` depend on row position, so a different file layout or a task retry after
executor loss can move rows between the training and test sets. Hash-based sampling is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabreg.functions.columns import as_level, column

_HASH_RANGE = float(2**32)


def uniform_by_id(id_column: str, seed: int) -> Column:
    """Return a uniform value per id: the first eight hex digits of ``md5('<seed>:<id>')`` divided by 2^32.

    The result is reproducible in any system with MD5. A null id yields null.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), as_level(id_column)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / _HASH_RANGE


def uniform_by_row(columns: Sequence[str], seed: int) -> Column:
    """Return a uniform value per distinct row by hashing the seed and all of ``columns``."""
    digest = F.xxhash64(F.lit(seed).cast("bigint"), *map(column, columns))
    return F.shiftrightunsigned(digest, 32) / _HASH_RANGE
