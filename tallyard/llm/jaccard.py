"""Exact, size-aware Jaccard self-join over word n-gram (shingle) sets.

Implements the size-aware join of Deng, Tao and Li (SIGMOD 2018) with prefix filtering. With
shingles sorted by ascending frequency, two similar sets share two shingles in their prefixes.
Light (small) sets enumerate all two-shingle subsets of their prefix and are joined on those
subsets. Heavy (large) sets scan the inverted list of each prefix shingle and are paired with the
sets found twice. The size boundary minimizes the cost estimated from the measured list lengths.

`similarity_join` returns all similar pairs of distinct texts. `similar_groups` only needs connected
components, so it pre-clusters large near-duplicate groups and skips already connected pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyard.llm.components import (
    join_on_key,
    connected_components,
    find_exact_duplicates,
    select_texts_with_id,
    join_pair_details,
    with_components,
)
from tallyard.llm.kernels.sets import SetOrdering, frequency_levels
from tallyard.llm.shelves import Shelves
from tallyard.runtime import (
    MaterializedFrame,
    create_local_dataframe,
    materialize,
    measure,
)

_SUBSET_SIZE = 2
# Cost of writing, shuffling and grouping a subset, relative to one index entry comparison.
_SUBSET_COST = 4
# Inverted lists longer than this are eligible for pre-clustering.
_LONG_LIST_THRESHOLD = 8
_NO_HEAVY_SETS = 1 << 62


@dataclass(frozen=True)
class SimilarityJoinResult:
    """Similar text `pairs`, plus the `members` table mapping documents to those texts."""

    pairs: DataFrame
    members: DataFrame


def similar_groups(
    documents: DataFrame,
    size: int = 5,
    similarity: float = 0.8,
    boundary: int | None = None,
) -> DataFrame:
    """Cluster documents whose `size`-word shingle sets meet the Jaccard `similarity` threshold.

    Only ASCII letters are lowercased. A text shorter than `size` words forms a single shingle.
    Null texts and texts without words have an empty set and match nothing. The threshold is
    inclusive. Sets with at least `boundary` shingles are treated as heavy; the boundary defaults
    to a cost-based choice and never affects the result.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the connected component) and
    `original_id` (the smallest id with identical text) for each row with a non-null id, including
    duplicate rows. Each id is assumed to identify one text. Other columns are ignored.
    """
    corpus = _Corpus.of(documents, size, similarity)
    components, entries = _precluster_long_lists(corpus.sets, corpus.threshold)
    if entries.rows:
        edges = corpus.links(entries.frame, boundary).drop("similarity")
        components = connected_components(components.union(edges))
    return corpus.members(components)


def similarity_join(
    documents: DataFrame,
    size: int = 5,
    similarity: float = 0.8,
    boundary: int | None = None,
) -> SimilarityJoinResult:
    """Find all pairs of similar texts. See `similar_groups` for edge cases and threshold handling.

    `pairs` has one row per matching pair of distinct texts, with `low`, `high` and their exact
    `similarity`. Texts are identified by `original_id`, so exact duplicates add no pairs, but the
    pair count is still quadratic in the size of a near-duplicate cluster.

    `members` is the output of `similar_groups` plus `n_links`: the number of other ids matching
    each document, including exact duplicates.
    """
    corpus = _Corpus.of(documents, size, similarity)
    entries = _find_unresolved_entries(
        _build_inverted_index(corpus.sets, corpus.threshold)
    )
    pairs = materialize(
        corpus.links(entries.frame, boundary).select("low", "high", "similarity")
    )
    members = corpus.members(connected_components(pairs.drop("similarity")))
    with_counts = join_on_key(
        members, _count_links(pairs, corpus.copies.frame), "original_id", "left"
    )
    return SimilarityJoinResult(
        pairs,
        with_counts.select(*members.columns, zeroifnull("n_links").alias("n_links")),
    )


def choose_size_boundary(entries: DataFrame) -> int:
    """Return the light/heavy size boundary that minimizes total subset and scan cost."""
    # Four buckets per doubling of the size, so fewer than 256 rows are collected.
    size_buckets = sorted(
        entries.groupBy("doc_id", "size")
        .agg(count("*").alias("prefix"), F.sum("comparisons").alias("scanned"))
        .groupBy(floor(4 * log2("size")))
        .agg(
            F.min("size").alias("smallest"),
            expr("sum(prefix * (prefix - 1) / 2) AS subsets"),
            F.sum("scanned").alias("scanned"),
        )
        .collect()
    )
    relative_costs = accumulate(
        (_SUBSET_COST * row.subsets - row.scanned for row in size_buckets), initial=0
    )
    return min(
        zip(
            relative_costs,
            [*(row.smallest for row in size_buckets), _NO_HEAVY_SETS],
            strict=True,
        )
    )[1]


@dataclass(frozen=True)
class _Corpus:
    """All row `ids`, exact duplicates (`copies`) and the distinct texts' `ordered` shingle sets."""

    ids: DataFrame
    copies: MaterializedFrame
    ordered: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, documents: DataFrame, size: int, similarity: float) -> "_Corpus":
        threshold = Fraction(similarity).limit_denominator(10_000)
        if size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "size must be positive, and similarity above 0 and at most 1"
            )
        texts = select_texts_with_id(documents)
        duplicates, total_bytes = find_exact_duplicates(texts)
        ordered_sets = materialize(
            _build_ordered_sets(texts, duplicates.frame, total_bytes, size, threshold)
        )
        return cls(texts.drop("text"), duplicates, ordered_sets, threshold)

    @property
    def sets(self) -> DataFrame:
        """The sets with enough shared shingles to potentially match another set."""
        return self.ordered.filter(F.size("shared") > 0)

    def links(self, entries: DataFrame, boundary: int | None) -> DataFrame:
        """Return verified similar pairs among index entries from different components."""
        boundary = boundary or choose_size_boundary(entries)
        matches = _match_light_sets(entries, boundary).union(
            _match_heavy_sets(entries, boundary)
        )
        return _verify(_select_candidate_pairs(matches), self.sets, self.threshold)

    def members(self, components: DataFrame) -> DataFrame:
        """Return every row with its shingle count, component id and original id."""
        by_original = self.ordered.groupBy(col("doc_id").alias("original_id"))
        sizes = by_original.agg(F.max("size").alias("n_shingles"))
        joined = join_on_key(
            with_components(self.ids, self.copies, components), sizes, "original_id"
        )
        return joined.select("doc_id", "n_shingles", "component_id", "original_id")


def _count_links(pairs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Count matches per `original_id`: its duplicates, plus similar texts and their duplicates."""
    duplicate_counts = materialize(duplicates.groupBy("original_id").count())
    edges = pairs.selectExpr("stack(2, low, high, high, low) AS (original_id, other)")
    neighbours = join_on_key(
        edges, duplicate_counts.toDF("other", "count"), "other", "left"
    )
    all_counts = duplicate_counts.union(
        neighbours.select("original_id", zeroifnull("count") + 1)
    )
    return all_counts.groupBy("original_id").agg(F.sum("count").alias("n_links"))


def _build_ordered_sets(
    texts: DataFrame,
    duplicates: DataFrame,
    total_bytes: int,
    size: int,
    threshold: Fraction,
) -> DataFrame:
    """Build each distinct text's shingle set, ordered using exact counts across those texts."""
    flagged = texts.withColumn("is_copy", lit(False)).unionByName(
        duplicates.select("doc_id", lit(True).alias("is_copy")),
        allowMissingColumns=True,
    )
    chunks = Shelves.of(flagged, total_bytes)
    ordering = SetOrdering(size, threshold, chunks.count)
    counts = chunks.send(ordering.count, "keys array<int>, counts array<int>")
    levels = chunks.answer(counts, frequency_levels, "levels array<tinyint>")
    schema = "doc_id bigint, size bigint, shared array<bigint>"
    return chunks.receive(levels, ordering.order, schema)


def _build_inverted_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index, keyed by `list`, with one entry per prefix shingle of each set.

    `limit` is the largest set size that could still meet the threshold given the shingles from
    this position on. `proves` is how much a match counts towards the two required shingles: it
    counts as both if the set is small enough to meet the threshold with a single shingle.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap = expr(f"(size * {numerator} - 1) div {denominator} + 1")
    prefix = F.slice(
        "shared", 1, (F.size("shared") - min_overlap + _SUBSET_SIZE).cast("int")
    )
    exploded_prefix = posexplode(prefix).alias("place", "list")
    entries = sets.select(
        "doc_id", "size", F.size("shared").alias("most"), exploded_prefix
    )
    max_overlap = f"bigint(least(most, most - place + {_SUBSET_SIZE - 1}))"
    return entries.selectExpr(
        "list",
        "doc_id",
        "size",
        f"{max_overlap} * {numerator + denominator} div {numerator} - size AS limit",
        f"if(size * {numerator} <= {denominator}, {_SUBSET_SIZE}, 1) AS proves",
        "doc_id AS component_id",
    )


def _precluster_long_lists(
    sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, MaterializedFrame]:
    """Return partial components and the index entries that could still merge them.

    Entries in a long inverted list are compared only with its leader, which clusters near
    duplicates in linear time. This repeats while new edges are found and the cost of scanning the
    long lists exceeds the size of the index.
    """
    components = create_local_dataframe(
        sets.sparkSession, [], "doc_id bigint, component_id bigint"
    )
    index = _build_inverted_index(sets, threshold)
    entries = _find_unresolved_entries(index)
    comparison_budget = entries.rows
    while (entries.metrics["crowd_comparisons"] or 0) > comparison_budget:
        long_list_entries = entries.frame.filter(
            col("is_outsider") & (col("length") > _LONG_LIST_THRESHOLD)
        )
        pairs = _select_candidate_pairs(
            long_list_entries.withColumnRenamed("leader", "other")
        )
        edges = measure(_verify(pairs, sets, threshold).drop("similarity"))
        if not edges.rows:
            break
        components = materialize(connected_components(components.union(edges.frame)))
        relabelled = join_on_key(
            entries.frame.drop("component_id"), components, "doc_id", "left"
        )
        component_id = coalesce("component_id", "doc_id")
        entries = _find_unresolved_entries(
            relabelled.withColumn("component_id", component_id).select(*index.columns)
        )
    return components, entries


def _find_unresolved_entries(entries: DataFrame) -> MaterializedFrame:
    """Return the entries that may still match another component, each with its list's leader.

    The leader is the entry with the most slack (`limit - size`) in the list's largest component.
    """
    slack = col("limit") - col("size")
    rank = struct(slack.alias("room"), "doc_id", "size", "limit", "component_id")
    component_stats = entries.groupBy("list", "component_id").agg(
        count("*").alias("length"),
        F.min("size").alias("least_size"),
        F.max("limit").alias("most_limit"),
        F.max(rank).alias("leader"),
    )
    list_stats = component_stats.groupBy("list").agg(
        count("*").alias("parts"),
        F.sum("length").alias("length"),
        F.min("least_size").alias("least_size"),
        F.max("most_limit").alias("most_limit"),
        F.max(struct("length", "leader"))["leader"].dropFields("room").alias("leader"),
    )
    multi_component = join_on_key(
        entries, list_stats.filter("parts > 1").drop("parts"), "list"
    )
    candidates = multi_component.filter("limit >= least_size AND size <= most_limit")
    is_outsider = col("component_id") != col("leader.component_id")
    cost_columns = {
        "is_outsider": is_outsider,
        "comparisons": col("length") * is_outsider.cast("double"),
    }
    return measure(
        candidates.drop("least_size", "most_limit").withColumns(cost_columns),
        crowd_comparisons=F.sum(
            when(col("length") > _LONG_LIST_THRESHOLD, col("comparisons"))
        ),
    )


def _match_light_sets(entries: DataFrame, boundary: int) -> DataFrame:
    """Match light sets whose prefixes share a two-shingle subset."""
    light = entries.filter(col("size") < boundary)
    by_set = light.groupBy("doc_id", "size", "proves", "component_id")
    prefixes = by_set.agg(
        sort_array(collect_set(struct("list", "limit"))).alias("prefix")
    )
    # When a single shared shingle is sufficient, also pair each shingle with itself.
    preceding_shingles = "slice(prefix, 1, place + proves - 1)"
    subsets = (
        prefixes.selectExpr("*", "posexplode(prefix) AS (place, second)")
        .selectExpr("*", f"explode({preceding_shingles}) AS first")
        .selectExpr(
            "xxhash64(first.list, second.list) AS list",
            "doc_id",
            "size",
            "least(first.limit, second.limit) AS limit",
            f"{_SUBSET_SIZE} AS proves",
            "component_id",
        )
    )
    unresolved = _find_unresolved_entries(subsets).frame
    return _scan_inverted_lists(unresolved, unresolved)


def _match_heavy_sets(entries: DataFrame, boundary: int) -> DataFrame:
    """Match heavy sets against all sets in their inverted lists."""
    heavy = entries.filter(col("size") >= boundary)
    light = entries.filter((col("size") < boundary) & (col("limit") >= boundary))
    return _scan_inverted_lists(heavy, heavy.union(light)).union(
        _scan_inverted_lists(light, heavy)
    )


def _scan_inverted_lists(entries: DataFrame, other_entries: DataFrame) -> DataFrame:
    """Join on `list` to the `is_outsider` rows of `other_entries`, keeping cross-component pairs."""
    other = struct("doc_id", "size", "limit", "component_id").alias("other")
    matches = join_on_key(
        entries, other_entries.filter("is_outsider").select("list", other), "list"
    ).filter(
        "component_id != other.component_id AND (NOT is_outsider OR doc_id < other.doc_id)"
    )
    return matches.select("doc_id", "size", "limit", "proves", "other")


def _select_candidate_pairs(matches: DataFrame) -> DataFrame:
    """Return pairs with enough shared shingles that pass the positional filter in both sets."""
    return (
        matches.filter("size <= other.limit AND other.size <= limit")
        .groupBy(
            greatest("doc_id", "other.doc_id").alias("high"),
            least("doc_id", "other.doc_id").alias("low"),
        )
        .agg(F.sum("proves").alias("proves"))
        .filter(col("proves") >= _SUBSET_SIZE)
        .select("high", "low")
    )


def _verify(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    paired_sets = join_pair_details(pairs, sets.select("doc_id", "size", "shared"))
    overlap = F.size(array_intersect("high_shared", "low_shared")).cast("bigint")
    total_size = col("high_size") + col("low_size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    similar_pairs = paired_sets.filter(
        overlap * (numerator + denominator) >= total_size * numerator
    )
    return similar_pairs.select(
        "high", "low", (overlap / (total_size - overlap)).alias("similarity")
    )
