"""Skew-aware joins of per-key lookup tables of any size back to their source rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, desc, expr

from tillgauge import settings
from tillgauge.functions.sql import quoted

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Per-row overhead in a broadcast hash table, excluding the values themselves.
ROW_OVERHEAD_BYTES = 64


def size_aggregates() -> list[Column]:
    """Return aggregates for the row count and a deliberately high estimate of the size in bytes."""
    return [
        count("*"),
        expr(
            f"coalesce(sum(octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES}), 0)"
        ),
    ]


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    join_condition = expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with size statistics and one or a few rows per join key."""

    table: DataFrame
    keys: Sequence[str]
    n_rows: int
    n_bytes: int

    @classmethod
    def measure(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup with size statistics. Save or checkpoint the table first, because every join rereads it."""
        return cls(table, keys, *table.agg(*size_aggregates()).first())

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.n_bytes <= settings.broadcast_bytes(self.table.sparkSession)

    def attach(
        self, df: DataFrame, how: str = "inner", busy_keys: int = MAX_HOT_KEYS
    ) -> DataFrame:
        """Add the lookup's non-key columns to ``df`` with an inner or left join.

        A semi or anti join instead keeps the rows whose key is, or is not, in the lookup.

        A small lookup is broadcast. For a large one, only the entries for hot keys are broadcast, up to the
        same size threshold. The remaining keys are too infrequent to cause skew and use a sort-merge join.
        """
        if self.is_small:
            return _null_safe_join(df, broadcast(self.table), self.keys, how)
        is_hot_key = self._is_busy(df, busy_keys)
        hot_df = _null_safe_join(
            df.filter(is_hot_key),
            broadcast(self.table.filter(is_hot_key)),
            self.keys,
            how,
        )
        return hot_df.unionByName(
            _null_safe_join(
                df.filter(~is_hot_key), self.table.hint("merge"), self.keys, how
            )
        )

    def _is_busy(self, df: DataFrame, busy_keys: int) -> Column:
        """Build a predicate for the hot keys whose entries fit in one broadcast. Keys are hashed to a fixed size."""
        dtypes = dict(self.table.dtypes)
        key_hash = f"xxhash64({', '.join(f'try_cast({quoted(key)} AS {dtypes[key]})' for key in self.keys)})"

        def build_hash_filter(hashes: Sequence[int]) -> Column:
            return expr(
                f"{key_hash} IN ({', '.join(map(str, hashes))})" if hashes else "false"
            )

        counts_df = df.groupBy(expr(key_hash)).count().orderBy(desc("count"))
        hot_hashes = [key for key, _ in counts_df.take(busy_keys)]
        sizes = dict(
            self.table.filter(build_hash_filter(hot_hashes))
            .groupBy(expr(key_hash))
            .agg(size_aggregates()[1])
            .collect()
        )
        cumulative_bytes = accumulate(sizes.get(key, 0) for key in hot_hashes)
        max_bytes = settings.broadcast_bytes(df.sparkSession)
        return build_hash_filter(
            [
                key
                for key, total in zip(hot_hashes, cumulative_bytes)
                if total <= max_bytes
            ]
        )
