"""Feature lists, mean imputation, and ordinal and one-hot encoding of categorical features.

Levels are matched as exact strings. Null is a separate level if it occurs in the training data.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    lit,
    when,
)

from tallyard.functions.categories import map_values
from tallyard.functions.numeric import finite_or_null
from tallyard.limits import INLINE_LEVELS
from tallyard.operators.joins import join_lookup
from tallyard.operators.ranking import with_position
from tallyard.runtime import collect_if_within_limit

UNSEEN_CODE = -1


@dataclass(frozen=True)
class Features:
    """A model's numeric (`numbers`) and categorical (`texts`) input columns."""

    numbers: tuple[str, ...]
    texts: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        """All feature columns, in training order."""
        return self.numbers + self.texts


def training_mean(name: str) -> Column:
    """Return an aggregate for the mean of a column's finite values, or 0 if there are none."""
    return coalesce(avg(finite_or_null(name)), lit(0.0))


def fit_means(training: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the `training_mean` of each column."""
    if not columns:
        return {}
    return (
        training.agg(*(training_mean(name).alias(name) for name in columns))
        .first()
        .asDict()
    )


def imputed(name: str, mean: float | Column) -> Column:
    """Cast the column to double, replacing null, NaN and infinite values with `mean`."""
    return coalesce(finite_or_null(col(name).cast("double")), lit(mean))


def impute_means(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    """Impute null and non-finite values with the means from `fit_means`."""
    return df.withColumns({name: imputed(name, mean) for name, mean in means.items()})


class LevelTable:
    """A lookup table from (`feature`, `level`) to a numeric `value` for categorical features.

    Small tables are inlined as expressions; large tables are joined.
    """

    def __init__(self, table: DataFrame, value: str):
        self.table = table.select("feature", "level", value)
        self.value = value

    @cached_property
    def _inline(self) -> list[Row] | None:
        return collect_if_within_limit(self.table, INLINE_LEVELS.of(self.table))

    @cached_property
    def _counts(self) -> Counter:
        if self._inline is None:
            return Counter(dict(self.table.groupBy("feature").count().collect()))
        return Counter(row["feature"] for row in self._inline)

    def count(self, feature: str) -> int:
        """Return the number of levels of a feature."""
        return self._counts[feature]

    def look_up(
        self, df: DataFrame, output_cols: Mapping[str, str], default: float
    ) -> DataFrame:
        """Write each feature's lookup value to its output column, or `default` if unseen."""
        if self._inline is not None:
            return df.withColumns(
                {
                    output_col: self._expression(feature, default)
                    for feature, output_col in output_cols.items()
                }
            )
        for feature, output_col in output_cols.items():
            levels = self.table.filter(col("feature") == feature).drop("feature")
            df = join_lookup(df, levels.toDF(feature, "_found"), [feature], "left")
            df = df.withColumn(output_col, coalesce("_found", lit(default))).drop(
                "_found"
            )
        return df

    def _expression(self, feature: str, default: float) -> Column:
        value_by_level = {
            level: value for name, level, value in self._inline if name == feature
        }
        return coalesce(map_values(feature, value_by_level), lit(default))


def fit_ordinal_codes(
    training: DataFrame, categorical_cols: Sequence[str], seen_by: str
) -> LevelTable:
    """Assign 1-based codes to each feature's levels, ordered by their minimum `seen_by` value.

    Ties are broken by level, with nulls last.
    """
    first_seen = (
        training.unpivot(
            col(seen_by).alias("_seen"), list(categorical_cols), "feature", "level"
        )
        .groupBy("feature", "level")
        .agg(F.min("_seen").alias("_seen"))
    )
    order = ["_seen", asc_nulls_last("level")]
    return LevelTable(
        with_position(first_seen, order, ["feature"], "code", "int"), "code"
    )


def encode_ordinal(
    df: DataFrame, categorical_cols: Sequence[str], codes: LevelTable
) -> DataFrame:
    """Replace categorical values with ordinal codes, using `UNSEEN_CODE` for unseen levels."""
    return codes.look_up(df, {name: name for name in categorical_cols}, UNSEEN_CODE)


def encode_one_hot(
    df: DataFrame, input_col: str, codes: LevelTable, output_col: str
) -> DataFrame:
    """Add a one-hot array in ordinal code order. Unseen levels are encoded as all zeros."""
    code = col(output_col)
    num_levels = codes.count(input_col)
    one_hot = array_insert(array_repeat(lit(0), num_levels - 1), code, 1)
    indicators = when(code != UNSEEN_CODE, one_hot).otherwise(
        array_repeat(lit(0), num_levels)
    )
    return codes.look_up(df, {input_col: output_col}, UNSEEN_CODE).withColumn(
        output_col, indicators
    )
