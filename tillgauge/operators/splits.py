"""Train/test splits that are deterministic across task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, rand, when, xxhash64

from tillgauge.functions.sql import quoted

SEED = 42
TRAIN_PERCENT = 70

# Metadata columns giving a row's location in a Parquet table, which distinguishes duplicate rows.
ROW_ID_COLUMNS = ("_metadata.file_name", "_metadata.row_index")


def key_bucket(key: str, n_buckets: int, seed: int = SEED) -> Column:
    """Hash the key to a deterministic 0-based bucket that any SQL engine can reproduce.

    The bucket is the first eight hex digits of the MD5 of ``<key>:<seed>``, modulo ``n_buckets``.
    A null key is treated as an empty string.
    """
    digest = f"md5(concat(coalesce(string({quoted(key)}), ''), ':{seed}'))"
    return expr(f"int(bigint(conv(substr({digest}, 1, 8), 16, 10)) % {n_buckets})")


def is_train_key(
    key: str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """Return a predicate that is true for keys assigned to the training set."""
    return key_bucket(key, 100, seed) < train_percent


def _with_split_name(df: DataFrame, is_train: Column) -> DataFrame:
    return df.withColumn("split_name", when(is_train, "train").otherwise("test"))


def keyed_split(
    df: DataFrame, key: str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` by key hash. Rows with the same key share a split, and new rows never reassign a key."""
    return _with_split_name(df, is_train_key(key, train_percent, seed))


def random_split(
    df: DataFrame,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Add ``split_name`` by assigning each row independently at random.

    With ``row_id`` columns, such as ``ROW_ID_COLUMNS``, the assignment is hash-based and identical on any
    cluster. Otherwise it depends on the sort order within each partition, so it is reproducible only
    if the partitioning stays the same.
    """
    columns = [quoted(name) for name in df.columns]
    if row_id:
        return _with_split_name(
            df, pmod(xxhash64(lit(seed), *columns, *row_id), lit(100)) < train_percent
        )
    return _with_split_name(
        df.sortWithinPartitions(xxhash64(*columns)), rand(seed) * 100 < train_percent
    )


def train_test_split(
    df: DataFrame,
    key: str | None = None,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, split by key if one is given and randomly otherwise."""
    if key:
        is_train = is_train_key(key, train_percent, seed)
        return df.filter(is_train), df.filter(~is_train)
    split_df = random_split(df, train_percent, seed)
    train_df, test_df = (
        split_df.filter(f"split_name = '{split}'").drop("split_name")
        for split in ("train", "test")
    )
    return train_df, test_df
