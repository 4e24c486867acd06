"""Fitted linear models over mean-imputed numeric and one-hot encoded categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    map_from_entries,
    zeroifnull,
)

from tallyard.functions import ColumnOrName
from tallyard.models.encoding import Features, LevelTable, imputed
from tallyard.operators.columns import require_columns, union_all
from tallyard.operators.joins import join_lookup
from tallyard.operators.ranking import slice_rows, with_position
from tallyard.runtime import create_local_dataframe, measure
from tallyard.sources.schemas import DOUBLE, TEXT, struct
from tallyard.sources.store import write_table
from tallyard.sources.tables import read_table

INTERCEPT = "intercept"

# `mean` is set for numeric features only, and `level` for non-null categorical levels only.
TERMS_SCHEMA = struct(feature=TEXT, level=TEXT, coefficient=DOUBLE, mean=DOUBLE)


def term_join_key(feature: ColumnOrName, level: ColumnOrName) -> Column:
    """Build a (feature, level) join key that distinguishes a null level from an empty string."""
    return concat_ws("\0", feature, level)


@dataclass(frozen=True)
class LinearModel:
    """Training means and weights. With no training rows, the intercept and predictions are null."""

    features: Features
    intercept: float | None
    means: dict[str, float]
    weights: dict[str, float]
    level_weights: LevelTable

    @classmethod
    def from_terms(cls, terms: DataFrame, features: Features) -> "LinearModel":
        """Build a model from a DataFrame with `TERMS_SCHEMA`."""
        is_categorical = col("feature").isin(*features.texts)
        # Collects only one row for the intercept and one per numeric feature.
        dense_terms = {
            row["feature"]: row for row in terms.filter(~is_categorical).collect()
        }
        intercept = dense_terms.pop(INTERCEPT, {"coefficient": None})["coefficient"]
        return cls(
            features,
            intercept,
            {name: row["mean"] for name, row in dense_terms.items()},
            {name: row["coefficient"] for name, row in dense_terms.items()},
            LevelTable(terms.filter(is_categorical), "coefficient"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        terms = read_table(spark, path)
        metadata = terms.schema["feature"].metadata
        return cls.from_terms(
            terms, Features(tuple(metadata["numbers"]), tuple(metadata["texts"]))
        )

    def save(self, path: str) -> None:
        """Write features, levels, means and weights as one table."""
        metadata = {"numbers": self.features.numbers, "texts": self.features.texts}
        write_table(self.terms().withMetadata("feature", metadata), path)

    def terms(self) -> DataFrame:
        """Return the model as a DataFrame with `TERMS_SCHEMA`."""
        dense_terms = [
            (name, None, weight, self.means[name])
            for name, weight in self.weights.items()
        ]
        if self.intercept is not None:
            dense_terms.insert(0, (INTERCEPT, None, self.intercept, None))
        level_terms = self.level_weights.table
        return union_all(
            [
                create_local_dataframe(
                    level_terms.sparkSession, dense_terms, TERMS_SCHEMA
                ),
                level_terms,
            ]
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as `output_col`. Levels not seen in training contribute zero."""
        require_columns(df, self.features.names, "the scoring input")
        weight_cols = {name: f"_weight_{name}" for name in self.features.texts}
        prediction = lit(self.intercept).cast("double")
        for name in sorted(self.weights):
            prediction += imputed(name, self.means[name]) * self.weights[name]
        prediction = sum(map(col, weight_cols.values()), prediction)
        scored_df = self.level_weights.look_up(df, weight_cols, 0.0).withColumn(
            output_col, prediction
        )
        return scored_df.drop(*weight_cols.values())

    def ranked_terms(self) -> DataFrame:
        """Rank terms by ascending coefficient magnitude. The intercept has a null position."""
        terms = self.terms().drop("mean")
        is_weight = col("feature") != INTERCEPT
        order = [F.abs("coefficient"), "feature", "level"]
        ranked_df = with_position(terms.filter(is_weight), order, data_type="int")
        return union_all([ranked_df, terms.filter(~is_weight)])

    def extreme_weights(self, count: int) -> DataFrame:
        """Return the top and bottom `count` weights by magnitude, with `side` and `position`."""
        weights = self.terms().filter(col("feature") != INTERCEPT)
        magnitude = F.abs("coefficient")
        return union_all(
            slice_rows(
                weights, [order, "feature", "level"], count, data_type="int"
            ).select(
                lit(side).alias("side"), "feature", "level", "position", "coefficient"
            )
            for side, order in (
                ("strongest", magnitude.desc()),
                ("weakest", magnitude.asc()),
            )
        )


@dataclass(frozen=True)
class GroupModels:
    """One linear model per group, stored as a table of the `keys` and `TERMS_SCHEMA` columns."""

    terms: DataFrame
    keys: Sequence[str]
    features: Features

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GroupModels":
        """Load models written by `save`."""
        terms = read_table(spark, path)
        metadata = terms.schema["feature"].metadata
        keys = [name for name in terms.columns if name not in TERMS_SCHEMA.names]
        return cls(
            terms, keys, Features(tuple(metadata["numbers"]), tuple(metadata["texts"]))
        )

    def save(self, path: str) -> None:
        """Write every group's levels, means and weights as one table."""
        metadata = {"numbers": self.features.numbers, "texts": self.features.texts}
        write_table(self.terms.withMetadata("feature", metadata), path)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Score each row with its group's model. Groups without a model get null predictions."""
        require_columns(df, [*self.keys, *self.features.names], "the scoring input")
        is_categorical = col("feature").isin(*self.features.texts)
        entries = collect_list(F.struct("feature", F.struct("coefficient", "mean")))
        grouped_terms = self.terms.filter(~is_categorical).groupBy(*self.keys)
        dense_terms = grouped_terms.agg(map_from_entries(entries).alias("_plain"))
        joined_df = join_lookup(df, dense_terms, self.keys, "left")
        prediction = col("_plain")[INTERCEPT]["coefficient"]
        for name in self.features.numbers:
            term = col("_plain")[name]
            prediction += imputed(name, term["mean"]) * term["coefficient"]
        level_weights = measure(
            self.terms.filter(is_categorical).select(
                *self.keys,
                term_join_key("feature", "level").alias("_term"),
                col("coefficient").alias("_weight"),
            )
        )
        for name in self.features.texts:
            keyed_df = joined_df.withColumn("_term", term_join_key(lit(name), name))
            joined_df = join_lookup(
                keyed_df, level_weights, [*self.keys, "_term"], "left"
            )
            joined_df = joined_df.withColumnRenamed("_weight", f"_weight_{name}")
            prediction += zeroifnull(f"_weight_{name}")
        return joined_df.select(*df.columns, prediction.alias(output_col))
