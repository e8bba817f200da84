"""Feature encoding and vector assembly for model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillgauge.functions.columns import (
    all_finite,
    all_not_null,
    column,
    numeric_columns,
)
from tillgauge.functions.sql import literal, quoted
from tillgauge.operators.encoding import CategoryCodes, code_column
from tillgauge.operators.profiling import summarise
from tillgauge.reports import Report


def assemble_features(
    df: DataFrame, columns: Sequence[str], on_invalid: str = "error"
) -> DataFrame:
    """Assemble numeric columns into the ``features`` vector.

    A null or NaN fails the job, unless ``on_invalid`` is ``skip`` (drop the row) or ``keep`` (emit NaN).
    """
    return VectorAssembler(
        inputCols=list(columns), outputCol="features", handleInvalid=on_invalid
    ).transform(df)


def unpack_features(df: DataFrame, passthrough: Sequence[str], size: int) -> DataFrame:
    """Return the passthrough columns and ``features`` expanded to ``f0, f1, ...``, for tools without vector support."""
    passthrough = [quoted(name) for name in passthrough]
    array_df = df.select(
        *passthrough, vector_to_array(col("features")).alias("_entries")
    )
    return array_df.selectExpr(
        *passthrough, *[f"_entries[{index}] AS f{index}" for index in range(size)]
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Encoder for model inputs: unchanged numeric columns followed by indexed categorical columns."""

    numeric: Sequence[str]
    codes: CategoryCodes

    @classmethod
    def fit(
        cls, df: DataFrame, categorical: Sequence[str], exclude: Sequence[str] = ()
    ) -> "FeatureEncoder":
        """Select all non-excluded numeric columns in schema order and fit the category codes."""
        return cls(
            numeric_columns(df, [*exclude, *categorical]),
            CategoryCodes.fit(df, categorical),
        )

    @property
    def categorical(self) -> list[str]:
        """The names of the categorical columns."""
        return list(self.codes.lookups)

    @property
    def names(self) -> list[str]:
        """The source column of each feature, in vector order."""
        return [*self.numeric, *self.categorical]

    @property
    def inputs(self) -> list[str]:
        """The numeric column of each feature after encoding, in vector order."""
        return [*self.numeric, *map(code_column, self.categorical)]

    def is_usable(self) -> Column:
        """Return a predicate for rows with all numeric features finite and all categorical features non-null."""
        return all_finite(*self.numeric) & all_not_null(*self.categorical)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the category codes so that the DataFrame has every column in ``inputs``."""
        return self.codes.apply(df)

    def transform(self, df: DataFrame, on_invalid: str = "error") -> DataFrame:
        """Add the category codes and the feature vector. Unseen categories are invalid, like null or NaN."""
        return assemble_features(self.encode(df), self.inputs, on_invalid)

    def entries(self, df: DataFrame, passthrough: Sequence[str]) -> DataFrame:
        """Return the passthrough columns and features ``f0, f1, ...`` without building a vector. Drops invalid rows."""
        features = {
            f"f{index}": column(name).cast("double")
            for index, name in enumerate(self.inputs)
        }
        return (
            self.encode(df)
            .withColumns(features)
            .select(*map(quoted, passthrough), *features)
            .dropna(subset=list(features))
        )

    def save(self, report: Report) -> None:
        """Save the feature layout and category codes to the report."""
        report.note(
            "feature_layout",
            {"numeric": list(self.numeric), "categorical": self.categorical},
        )
        if self.categorical:
            report.write("category_codes", self.codes.to_table())

    @classmethod
    def load(cls, report: Report) -> "FeatureEncoder":
        """Load an encoder written by ``save``."""
        layout = report.figures("feature_layout")
        categorical = layout["categorical"]
        codes = (
            CategoryCodes.from_table(report.read("category_codes"), categorical)
            if categorical
            else CategoryCodes({})
        )
        return cls(layout["numeric"], codes)


def audit_invalid_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count invalid rows per feature, returning ``column_name, n_faulty, n_only, n_kept, n_usable``.

    Null and NaN are invalid. ``n_only`` counts rows that are invalid only in this column, which dropping
    the column would recover. ``n_usable`` counts rows with no invalid values, out of ``n_kept`` in total.
    """
    float_columns = {
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    }

    def build_invalid_flag(name: str) -> str:
        value = quoted(name)
        return (
            f"int(isnull({value}) OR isnan({value}))"
            if name in float_columns
            else f"int(isnull({value}))"
        )

    def build_row(name: str) -> list[str]:
        is_invalid = f"{quoted(name)} = 1"
        return [
            literal(name),
            f"count_if({is_invalid})",
            f"count_if({is_invalid} AND _all = 1)",
            "count(*)",
            "count_if(_all = 0)",
        ]

    flags_df = df.selectExpr(
        *[f"{build_invalid_flag(name)} AS {quoted(name)}" for name in columns]
    )
    return summarise(
        flags_df.selectExpr("*", f"{' + '.join(map(quoted, columns))} AS _all"),
        "column_name string, n_faulty bigint, n_only bigint, n_kept bigint, n_usable bigint",
        map(build_row, columns),
    )
