"""Data mixing with per-source target weights that change over the course of training.

A schedule is a table of `source` and `weights`: the source's weight at evenly spaced points from
the start of training (0) to its end (1), linearly interpolated in between. A single weight is
constant. The integral of a source's weights determines its share of all words, and the cumulative
integral (its demand) determines how many of them training needs by a given point.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    forall,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tallyard.functions import top_level
from tallyard.llm.ordering import document_hash, compute_prefix_sums
from tallyard.llm.shelves import unpack_rows
from tallyard.llm.text import word_count
from tallyard.operators.joins import join_groups, join_lookup
from tallyard.operators.ranking import with_position
from tallyard.runtime import measure


def build_ramped_schedule(
    documents: DataFrame, mean_weights: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Build a schedule in which all sources start at the same weight and ramp linearly.

    `mean_weights` are assigned to sources round-robin, in code point order with nulls last.
    """
    sources = documents.select("source").distinct()
    ranked = with_position(sources, [asc_nulls_last("source")])
    mean = lit([float(weight) for weight in mean_weights])[
        (col("position") - 1) % len(mean_weights)
    ]
    start = lit(float(min(mean_weights)))
    return ranked.select("source", array(start, 2 * mean - start).alias("weights"))


def plan_mix(
    documents: DataFrame,
    schedule: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Plan how many times, and at which points in training, each document is sampled.

    The budget is `share` times the corpus word count. Each source is capped at `max_epochs` times
    its own word count, and the excess is redistributed to the others by weight. A source is read
    in the same shuffled order every epoch. A document is sampled in full if its midpoint falls
    within the source's target, and is positioned where cumulative demand reaches that midpoint.
    A source therefore misses its target by at most half a document.

    Returns every row with `size` (the word count by default), `source_size`, `target` and
    `positions` (the points at which it is sampled). Null is treated as a source of its own.
    Sources missing from the schedule have weight zero. Null texts and texts without words are
    never sampled. Duplicate rows and rows with a null id count as separate documents. The result
    is deterministic.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    size = word_count("text") if size is None else zeroifnull(size).cast("bigint")
    rows = documents.select(
        struct("*").alias("row"),
        "source",
        size.alias("size"),
        document_hash(seed).alias("draw"),
    )
    prefix_sums = compute_prefix_sums(rows, "source", col("size"))
    source_sizes = prefix_sums.totals.withColumnRenamed("total", "source_size")
    scheduled = join_groups(
        source_sizes, _with_cumulative_demand(schedule), ["source"], "left"
    )
    sources = _with_targets(scheduled, share, max_epochs)

    def get_midpoint(epoch: Column) -> Column:
        return epoch * col("source_size") + col("before") + col("size") / 2

    epochs = sequence(lit(0), lit(max_epochs - 1))
    sampled_epochs = F.filter(
        epochs, lambda epoch: (col("size") > 0) & (get_midpoint(epoch) < col("target"))
    )
    positions = transform(
        sampled_epochs,
        lambda epoch: _invert_demand(get_midpoint(epoch) / col("target")),
    )
    planned = join_lookup(prefix_sums.rows, sources, ["source"]).select(
        "row", "size", "source_size", "target", positions.alias("positions")
    )
    return unpack_rows(planned, documents)


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a `plan_mix` result to one row per sample and `epoch`, range-sorted by `position`."""
    documents = plan.drop("positions")
    row = struct(*map(top_level, documents.columns)).alias("row")
    samples = plan.select(row, posexplode("positions").alias("epoch", "position"))
    sort_keys = ["position", "row.doc_id"]
    return unpack_rows(
        samples.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        documents,
    )


def with_steps(df: DataFrame) -> DataFrame:
    """Add `step`, the zero-based row index across Parquet files of `build_training_order` output.

    A scan can read files in any order, so `step` preserves the training order for later stages
    without shuffling the rows. It is null for rows that are not read directly from files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn("step", lit(None).cast("bigint"))
    row = struct(*map(top_level, df.columns)).alias("row")
    rows = df.select(
        row, metadata["file_path"].alias("file"), metadata["row_index"].alias("index")
    )
    running_count = F.sum("count").over(Window.orderBy(length("file"), "file"))
    file_offsets = (
        rows.groupBy("file")
        .count()
        .select("file", (running_count - col("count")).alias("start"))
    )
    numbered = join_lookup(rows, file_offsets, ["file"]).selectExpr(
        "row", "start + index AS step"
    )
    return unpack_rows(numbered, df)


def _with_cumulative_demand(schedule: DataFrame) -> DataFrame:
    """Validate the schedule and add `demand`, the integral of its weights up to each point."""
    raw_weights = col("weights").cast("array<double>")
    is_valid = (F.size(raw_weights) > 0) & forall(
        raw_weights, lambda w: (w >= 0) & (w < float("inf"))
    )
    by_source = schedule.groupBy("source")
    validated = measure(
        by_source.agg(count("*").alias("rows"), F.max("weights").alias("weights")),
        faults=count_if((col("rows") > 1) | ~coalesce(is_valid, lit(False))),
    )
    if validated.metrics["faults"]:
        raise ValueError(
            "a schedule needs one row per source, of finite, non-negative weights"
        )
    weights = when(
        F.size(raw_weights) == 1, concat(raw_weights, raw_weights)
    ).otherwise(raw_weights)
    num_segments = F.size("weights") - 1

    def accumulate_area(acc: Column, segment: Column) -> Column:
        area = (col("weights")[segment - 1] + col("weights")[segment]) / (
            2 * num_segments
        )
        return array_append(acc, element_at(acc, -1) + area)

    demand = aggregate(sequence(lit(1), num_segments), lit([0.0]), accumulate_area)
    return validated.frame.select("source", weights.alias("weights")).withColumn(
        "demand", demand
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add `target`, raising the words per unit of weight until capped targets sum to the budget."""
    weight = zeroifnull(element_at("demand", -1))
    cap = col("source_size") * float(max_epochs)
    measured = measure(sources, words=F.sum("source_size"))
    budget = share * (measured.metrics["words"] or 0)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        capped_size, uncapped_weight = measured.frame.agg(
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        next_scale = (
            (budget - (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return measured.frame.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def _invert_demand(fraction: Column) -> Column:
    """Solve a quadratic for the point at which a source reaches `fraction` of its total demand."""
    weights = col("weights")
    demand = col("demand")
    num_segments = F.size("weights") - 1
    target_demand = fraction * element_at(demand, -1)
    segment = greatest(
        F.size(F.filter(demand, lambda value: value < target_demand)) - 1, lit(0)
    )
    remainder = (target_demand - demand[segment]) * num_segments
    slope = weights[segment + 1] - weights[segment]
    weight_at_target = sqrt(
        greatest(weights[segment] ** 2 + 2 * slope * remainder, lit(0.0))
    )
    return (
        segment
        + zeroifnull(try_divide(2 * remainder, weights[segment] + weight_at_target))
    ) / num_segments
