"""Newton solver for L2-regularised linear models with any number of groups and categorical levels.

Levels are indexed per group, and levels and weights are stored in DataFrames. All groups are fitted
in the same few passes over the data. The lowest-dimensional groups, as many as fit within
`HESSIAN_CELLS`, aggregate dense derivatives that are collected to the driver. The remaining groups
aggregate sparse derivatives and compute their Newton steps on the executors. Both paths produce
the same steps.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyard.kernels.newton import (
    NewtonState,
    Loss,
    compute_dense_sums,
    compute_sparse_sums,
)
from tallyard.limits import HESSIAN_CELLS
from tallyard.models.encoding import Features, imputed, training_mean
from tallyard.models.linear import INTERCEPT, TERMS_SCHEMA, term_join_key
from tallyard.operators.columns import union_all
from tallyard.operators.joins import join_ids, join_lookup, with_group_values
from tallyard.operators.ranking import with_position
from tallyard.runtime import MaterializedFrame, create_local_dataframe, measure

_WEIGHTS_SCHEMA = "_group bigint, _slot bigint, weight double"
_STATE_SCHEMA = f"{_WEIGHTS_SCHEMA}, step double, loss double, is_done boolean"


@dataclass(frozen=True)
class Objective:
    """A loss function plus an L2 term of `penalty` / 2 times the squared weights.

    `constant` maps the label mean to the optimal intercept of an intercept-only model. If that
    intercept is infinite, no other terms are fitted for the group.
    """

    loss: Loss
    constant: Callable[[Column], Column]
    penalty: float
    max_iterations: int = 1000


def fit_terms(
    training: DataFrame,
    features: Features,
    label_col: str,
    keys: Sequence[str],
    objective: Objective,
) -> DataFrame:
    """Fit one model per group and return the `keys` and `TERMS_SCHEMA` columns.

    Each group has its own means and levels.
    """
    levels = _index_levels(training, features, keys)
    groups = _summarise_groups(training, features, label_col, keys, levels, objective)
    trainable_groups = groups.frame.filter(F.abs("_start") < float("inf"))
    problem = _encode(
        training, features, label_col, keys, trainable_groups, levels, objective
    )

    dense_groups = _select_dense_groups(trainable_groups, 1 + len(features.numbers))
    weights = _descend_dense(problem, dense_groups)
    if len(dense_groups) < groups.metrics["fitted"]:
        sparse_groups = trainable_groups.join(
            weights.filter("_slot = 0"), "_group", "anti"
        )
        weights = weights.union(_optimise_sparse(problem, sparse_groups))
    return _weights_to_terms(weights, features, keys, groups.frame, levels.frame)


@dataclass(frozen=True)
class _Problem:
    """Encoded training data and the objective to minimise.

    `rows` contains `_group`, `_label`, the dense columns in `plain` (a constant 1 and the centred
    numeric features), and the categorical level index columns in `slots`.
    """

    rows: DataFrame
    partitions: int
    plain: list[str]
    slots: list[str]
    objective: Objective

    def reader(self) -> Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]:
        """Return a function that extracts a batch's group IDs, dense values, slots and labels."""
        dense_cols, slot_cols = self.plain, self.slots

        def read_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            def to_matrix(names: list[str], dtype: type) -> np.ndarray:
                columns = [batch[name].to_numpy() for name in names]
                return np.array(columns, dtype).reshape(len(names), len(batch)).T

            group_ids = batch["_group"].to_numpy()
            labels = batch["_label"].to_numpy()
            return (
                group_ids,
                to_matrix(dense_cols, float),
                to_matrix(slot_cols, int),
                labels,
            )

        return read_batch


def _index_levels(
    training: DataFrame, features: Features, keys: Sequence[str]
) -> MaterializedFrame:
    """Index each group's levels, returning the keys, `feature`, `level`, `_term` and `_slot`."""
    pairs = array(
        *(struct(lit(name), col(name).alias("level")) for name in features.texts)
    )
    typed_pairs = pairs.cast("array<struct<feature: string, level: string>>")
    levels = training.select(*keys, inline(typed_pairs)).distinct()
    levels = levels.withColumns(
        {"_term": term_join_key("feature", "level"), "_all": lit(0)}
    )
    indexed_levels = with_position(levels, ["_term"], [*keys, "_all"], "_slot").drop(
        "_all"
    )
    return measure(
        indexed_levels.withColumn("_slot", col("_slot") + len(features.numbers))
    )


def _summarise_groups(
    training: DataFrame,
    features: Features,
    label_col: str,
    keys: Sequence[str],
    levels: MaterializedFrame,
    objective: Objective,
) -> MaterializedFrame:
    """Compute each group's ID `_group`, `_means`, dimension `_width` and intercept `_start`."""
    means = array(*map(training_mean, features.numbers)).cast("array<double>")
    summary = training.groupBy(*keys).agg(
        avg(label_col).alias("_mean"), means.alias("_means")
    )
    groups = (
        union_all([summary, levels.frame.select(*keys, "_slot")])
        .groupBy(*keys)
        .agg(
            objective.constant(F.max("_mean")).alias("_start"),
            F.max("_means").alias("_means"),
            (coalesce(F.max("_slot"), lit(len(features.numbers))) + 1).alias("_width"),
        )
        .filter("_start IS NOT NULL")
        .withColumn("_group", monotonically_increasing_id())
    )
    return measure(groups, fitted=count_if(F.abs("_start") < float("inf")))


def _encode(
    training: DataFrame,
    features: Features,
    label_col: str,
    keys: Sequence[str],
    groups: DataFrame,
    levels: MaterializedFrame,
    objective: Objective,
) -> _Problem:
    joined_df = with_group_values(training, groups, keys).filter(isnotnull("_group"))
    slot_lookup = replace(levels, frame=levels.frame.select(*keys, "_term", "_slot"))
    slot_cols = [f"_slot{index}" for index in range(len(features.texts))]
    for name, slot_col in zip(features.texts, slot_cols, strict=True):
        keyed_df = joined_df.withColumn("_term", term_join_key(lit(name), name))
        joined_df = join_lookup(
            keyed_df, slot_lookup, [*keys, "_term"]
        ).withColumnRenamed("_slot", slot_col)
    dense_cols = {"_value0": lit(1.0)}
    for index, name in enumerate(features.numbers):
        dense_cols[f"_value{index + 1}"] = imputed(name, get("_means", index)) - get(
            "_means", index
        )
    extra_cols = {
        "_label": col(label_col).cast("double"),
        "_partition": spark_partition_id(),
    }
    encoded = measure(
        joined_df.withColumns(dense_cols | extra_cols).select(
            "_group", *extra_cols, *dense_cols, *slot_cols
        ),
        partitions=F.max("_partition") + 1,
    )
    num_partitions = encoded.metrics["partitions"]
    return _Problem(
        encoded.frame.drop("_partition"),
        num_partitions,
        list(dense_cols),
        slot_cols,
        objective,
    )


def _select_dense_groups(groups: DataFrame, min_width: int) -> list[Row]:
    """Select the lowest-dimensional groups whose Hessians together fit in `HESSIAN_CELLS`."""
    max_cells = HESSIAN_CELLS.of(groups)
    sorted_groups = groups.select("_width", "_group", "_start").orderBy(
        "_width", "_group"
    )
    candidates = sorted_groups.take(max_cells // min_width**2)
    cumulative_cells = accumulate(group["_width"] ** 2 for group in candidates)
    return candidates[
        : len(list(takewhile(lambda total: total <= max_cells, cumulative_cells)))
    ]


def _descend_dense(problem: _Problem, groups: list[Row]) -> DataFrame:
    states = {
        group: NewtonState(
            np.r_[initial_intercept, np.zeros(width - 1)], np.zeros(width)
        )
        for width, group, initial_intercept in groups
    }
    for _ in range(problem.objective.max_iterations):
        trials = {
            group: state.trial for group, state in states.items() if not state.is_done
        }
        if not trials:
            break
        for group, sums in _sum_dense(problem, trials).items():
            states[group].advance_dense(sums, problem.objective.penalty)
    weights = (
        (group, *pair)
        for group, state in states.items()
        for pair in enumerate(state.trial)
    )
    return create_local_dataframe(problem.rows.sparkSession, weights, _WEIGHTS_SCHEMA)


def _sum_dense(
    problem: _Problem, trials: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Aggregate `compute_dense_sums` for each group at its trial weights, in a single pass."""
    read_batch = problem.reader()
    loss = problem.objective.loss
    sizes = (1 + len(trial) + len(trial) ** 2 for trial in trials.values())
    *offsets, num_cells = accumulate(sizes, initial=0)
    offset_by_group = dict(zip(trials, offsets, strict=True))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for group_ids, *columns in map(read_batch, batches):
            for group in trials.keys() & set(np.unique(group_ids).tolist()):
                mask = group_ids == group
                sums[group] += compute_dense_sums(
                    loss, *(column[mask] for column in columns), trials[group]
                )
        for group, total in sums.items():
            cell_indices = offset_by_group[group] + np.arange(len(total))
            yield pa.record_batch({"cell": cell_indices, "total": total})

    partial_sums = problem.rows.mapInArrow(sum_partition, "cell bigint, total double")
    if problem.partitions * num_cells > HESSIAN_CELLS.of(partial_sums):
        partial_sums = partial_sums.groupBy("cell").agg(F.sum("total").alias("total"))
    collected_sums = partial_sums.toArrow()
    totals = np.bincount(
        collected_sums["cell"].to_numpy(), collected_sums["total"].to_numpy()
    )
    return dict(zip(trials, np.split(totals, offsets[1:]), strict=True))


def _optimise_sparse(problem: _Problem, groups: DataFrame) -> DataFrame:
    penalty = problem.objective.penalty

    def apply_newton_step(state_table: pa.Table, sums: pa.Table) -> pa.Table:
        if not len(sums):
            return state_table
        state_table = state_table.sort_by("_slot")
        weights, step, losses = (
            state_table[name].to_numpy() for name in ("weight", "step", "loss")
        )
        state = NewtonState(weights, step, losses[0])
        state.advance_sparse(sums, penalty)
        status_cols = [
            np.full(len(state_table), value) for value in (state.loss, state.is_done)
        ]
        return pa.table(
            [*state_table.columns[:2], state.weights, state.step, *status_cols],
            state_table.column_names,
        )

    state_df = groups.selectExpr(
        "*", "explode(sequence(0, _width - 1)) AS _slot"
    ).selectExpr(
        "_group",
        "_slot",
        "if(_slot = 0, _start, 0) AS weight",
        "double(0) AS step",
        "double('inf') AS loss",
        "false AS is_done",
    )
    for _ in range(problem.objective.max_iterations):
        materialized = measure(state_df, open=count_if(~col("is_done")))
        state_df = materialized.frame
        if not materialized.metrics["open"]:
            break
        trials = state_df.filter("NOT is_done").selectExpr(
            "_group", "_slot", "weight + step AS weight"
        )
        sums = _sum_sparse(problem, replace(materialized, frame=trials)).groupBy(
            "_group"
        )
        state_df = (
            state_df.groupBy("_group")
            .cogroup(sums)
            .applyInArrow(apply_newton_step, _STATE_SCHEMA)
        )
    return state_df.selectExpr("_group", "_slot", "weight + step AS weight")


def _sum_sparse(problem: _Problem, trials: MaterializedFrame) -> DataFrame:
    """Aggregate `compute_sparse_sums` for the groups with trial weights, in a single pass."""
    read_batch = problem.reader()
    loss = problem.objective.loss

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, labels = read_batch(batch)
            yield from compute_sparse_sums(
                *columns, loss(batch["_score"].to_numpy(), labels)
            ).to_batches()

    dense_weights = _gather_dense_weights(trials.frame, len(problem.plain))
    joined_df = join_lookup(problem.rows, dense_weights, ["_group"], join=join_ids)
    score = sum(
        col(name) * get("_plain", slot) for slot, name in enumerate(problem.plain)
    )
    for slot_col in problem.slots:
        level_weights = replace(
            trials, frame=trials.frame.toDF("_group", slot_col, f"{slot_col}_weight")
        )
        joined_df = join_lookup(
            joined_df, level_weights, ["_group", slot_col], join=join_ids
        )
        score += col(f"{slot_col}_weight")
    scored_df = joined_df.select(*problem.rows.columns, score.alias("_score"))
    partial_sums = scored_df.mapInArrow(
        sum_batches, "_group bigint, i bigint, j bigint, total double"
    )
    return partial_sums.groupBy("_group", "i", "j").agg(F.sum("total").alias("total"))


def _gather_dense_weights(weights: DataFrame, count: int) -> DataFrame:
    """Aggregate each group's intercept and numeric feature weights into the `_plain` array."""
    weight_array = array(
        *(expr(f"max(if(_slot = {slot}, weight, NULL))") for slot in range(count))
    )
    return (
        weights.filter(col("_slot") < count)
        .groupBy("_group")
        .agg(weight_array.alias("_plain"))
    )


def _weights_to_terms(
    weights: DataFrame,
    features: Features,
    keys: Sequence[str],
    groups: DataFrame,
    levels: DataFrame,
) -> DataFrame:
    """Map weights to their features and levels, and adjust the intercept to undo mean centring."""
    numeric_terms = [
        (name, get("_plain", index + 1), get("_means", index))
        for index, name in enumerate(features.numbers)
    ]
    intercept = get("_plain", 0) - sum(
        weight * mean for _, weight, mean in numeric_terms
    )
    intercept_term = INTERCEPT, coalesce(intercept, "_start"), lit(None)
    term_structs = (
        struct(lit(name), lit(None), weight, mean).cast(TERMS_SCHEMA)
        for name, weight, mean in [intercept_term, *numeric_terms]
    )
    dense_weights = groups.join(
        _gather_dense_weights(weights, 1 + len(numeric_terms)), "_group", "left"
    )
    group_levels = with_group_values(levels, groups.select(*keys, "_group"), keys)
    level_terms = group_levels.join(weights, ["_group", "_slot"]).selectExpr(
        *keys, "feature", "level", "weight AS coefficient"
    )
    dense_terms = dense_weights.select(*keys, inline(array(*term_structs))).filter(
        isnotnull("coefficient")
    )
    return union_all([dense_terms, level_terms])
