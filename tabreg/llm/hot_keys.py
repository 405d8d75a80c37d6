"""Salted lookup joins for tables with skewed join keys.

Spark's adaptive skew join optimization does not apply if one side is an aggregate, or if the next step groups
or joins by the same key. Salting works regardless of the surrounding plan: a hot key's rows are spread across
salt values, and its lookup row is replicated once per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.columns import create_local_dataframe

MIN_SHARE_ROWS = 256
# Target rows per salt is at least 1/MAX_SALTS of all rows, so under MAX_SALTS keys are hot: at most 1 MB to broadcast.
MAX_SALTS = 2**16


class HotKeys:
    """Skewed join keys, whose row counts exceed the target number of rows per salt.

    ``sizes`` has the key columns followed by a row count; rare keys may be omitted. The counts affect
    only partitioning, never the join result.
    """

    def __init__(self, sizes: DataFrame) -> None:
        *key_cols, count_col = sizes.columns
        rows_per_salt = F.greatest(
            F.lit(MIN_SHARE_ROWS), sizes.agg(F.sum(count_col)).scalar() / MAX_SALTS
        )
        salt_counts = sizes.select(
            F.xxhash64(*key_cols),
            F.ceil(F.col(count_col) / rows_per_salt).alias("shares"),
        )
        self._shares = dict(salt_counts.filter("shares > 1").collect())

    def __len__(self) -> int:
        return len(self._shares)

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        join_keys: Sequence[str],
        salt_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted ``inner`` or ``left`` join on ``join_keys``, whose types must match in both tables.

        ``salt_by`` names a column that distinguishes rows of ``df`` with the same key. The salt is derived from
        its hash, so it is deterministic across task retries.
        """
        if not self._shares:
            return df.join(lookup, list(join_keys), how)
        salt_counts = F.broadcast(
            create_local_dataframe(
                df.sparkSession, list(self._shares.items()), "_key long, _shares long"
            )
        )

        def with_salt_counts(table: DataFrame) -> DataFrame:
            return table.join(
                salt_counts, F.xxhash64(*join_keys) == F.col("_key"), "left"
            )

        n_salts = F.coalesce("_shares", F.lit(1))
        salted = with_salt_counts(df).withColumn(
            "_share", F.pmod(F.xxhash64(salt_by), n_salts)
        )
        replicated = with_salt_counts(lookup).withColumn(
            "_share", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        salted, replicated = (
            table.drop("_key", "_shares") for table in (salted, replicated)
        )
        return salted.join(replicated, [*join_keys, "_share"], how).drop("_share")
