"""Categorical encoding. Codes start at 0 in descending frequency, with ties broken by code point order.

Codes are stored in a lookup table, so columns may have any cardinality. Strings are compared without
normalisation, and null has no code.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, coalesce, col, desc, row_number

from tillgauge.functions.columns import all_not_null, column
from tillgauge.operators.lookups import Lookup, size_aggregates
from tillgauge.operators.profiling import MARGINAL_COUNT, MARGINAL_NAME, value_counts
from tillgauge.operators.sorting import with_row_numbers
from tillgauge.storage import checkpoint


def code_column(name: str) -> str:
    """Return the name of the column that holds a categorical column's codes."""
    return f"{name}_indexed"


def _build_column_lookups(df: DataFrame, columns: Sequence[str]) -> dict[str, Lookup]:
    """Split a materialised DataFrame into one lookup per ``column_name``, sizing them all in one scan."""
    sizes = {
        name: size
        for name, *size in df.groupBy("column_name").agg(*size_aggregates()).collect()
    }
    return {
        name: Lookup(
            df.filter(col("column_name") == name), [name], *sizes.get(name, (0, 0))
        )
        for name in columns
    }


def _assign_codes(
    counts_df: DataFrame, lookups: Mapping[str, Lookup]
) -> dict[str, DataFrame]:
    """Return ``column_name, value, code`` for each column. Large vocabularies use a range-partitioned sort.

    Each small vocabulary is ranked in one task. Only its rows are shuffled there, because the other counts can be
    as large as the source data. The ranks are checkpointed so that later joins do not rescan the counts.
    """
    order = [desc("n"), asc("value")]
    name_col = col("column_name")
    ranked_dfs = {
        name: with_row_numbers(lookup.table, order, "place")
        for name, lookup in lookups.items()
        if not lookup.is_small
    }
    if small_vocab_columns := [name for name in lookups if name not in ranked_dfs]:
        rank = row_number().over(Window.partitionBy(name_col).orderBy(*order))
        small_vocab_df = checkpoint(
            counts_df.filter(name_col.isin(small_vocab_columns)).withColumn(
                "place", rank
            )
        )
        ranked_dfs |= {
            name: small_vocab_df.filter(name_col == name)
            for name in small_vocab_columns
        }
    return {
        name: df.selectExpr("column_name", "value", "double(place - 1) AS code")
        for name, df in ranked_dfs.items()
    }


@dataclass(frozen=True)
class CategoryCodes:
    """Fitted value-to-code mappings for categorical columns, applicable to any DataFrame."""

    lookups: Mapping[str, Lookup]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CategoryCodes":
        """Count the values of all the columns in one scan and rank them by frequency."""
        return (
            cls._from_counts(checkpoint(value_counts(df, columns)), columns)
            if columns
            else cls({})
        )

    @classmethod
    def from_marginals(
        cls, marginals_df: DataFrame, columns: Sequence[str]
    ) -> "CategoryCodes":
        """Build codes from precomputed ``marginals`` that cover the columns, without rescanning the source."""
        counts_df = marginals_df.select(
            MARGINAL_NAME, coalesce(*map(column, columns)), MARGINAL_COUNT
        )
        return cls._from_counts(
            counts_df.toDF("column_name", "value", "n").dropna(), columns
        )

    @classmethod
    def _from_counts(
        cls, counts_df: DataFrame, columns: Sequence[str]
    ) -> "CategoryCodes":
        lookups = _build_column_lookups(counts_df, columns)
        ranked_dfs = _assign_codes(counts_df, lookups)
        return cls(
            {
                name: replace(lookup, table=ranked_dfs[name])
                for name, lookup in lookups.items()
            }
        )

    @classmethod
    def from_table(cls, codes_df: DataFrame, columns: Sequence[str]) -> "CategoryCodes":
        """Load codes from the saved output of ``to_table``."""
        return cls(_build_column_lookups(codes_df, columns))

    def to_table(self) -> DataFrame:
        """Return ``column_name, value, code`` for every known value."""
        return reduce(
            DataFrame.union, (lookup.table for lookup in self.lookups.values())
        )

    @property
    def sizes(self) -> dict[str, int]:
        """The vocabulary size of each column."""
        return {name: lookup.n_rows for name, lookup in self.lookups.items()}

    @property
    def is_small(self) -> bool:
        """Whether every lookup can be broadcast, so applying the codes needs no shuffle."""
        return all(lookup.is_small for lookup in self.lookups.values())

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_indexed`` for each column; it is null for a null or unseen value."""
        for name, lookup in self.lookups.items():
            codes_df = lookup.table.select(
                column("value").alias(name), column("code").alias(code_column(name))
            )
            df = replace(lookup, table=codes_df).attach(df, "left")
        return df


def string_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit and apply frequency-ordered codes, dropping rows with a null in any of the columns.

    A dropped row still contributes to the frequencies of its non-null columns.
    """
    return CategoryCodes.fit(df, columns).apply(df.filter(all_not_null(*columns)))
