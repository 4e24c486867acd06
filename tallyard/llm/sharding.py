"""Shard assignment using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key and its
own name, with its weight as the rate, and the lowest score is selected (as in CRUSH, Weil et al.,
2006). A child's score is independent of its siblings, so changing its weight moves keys only into
or out of that child, never between two subtrees whose weights are unchanged.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    inline,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tallyard.llm.ordering import document_hash, compute_prefix_sums
from tallyard.llm.shelves import packed, unpack_rows
from tallyard.sources.store import write_table

_LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A shard and its location in the tree. A weight of zero drains it."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A weighted hierarchy of regions, racks and shards.

    The weight of a region or rack is the sum of its children's weights, unless `pinned` overrides
    it for the path `(region,)` or `(region, rack)`. Changes beneath a pinned node move keys only
    within that node.
    """

    shards: Sequence[Shard]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if (
            not any(weights)
            or min(weights) < 0
            or min(self.pinned.values(), default=1) <= 0
        ):
            raise ValueError("weights must be positive; only some shards may have none")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")

    @classmethod
    def even(
        cls, num_shards: int, num_regions: int = 2, racks_per_region: int = 2
    ) -> "ShardTree":
        """Distribute equal shards round-robin over regions and racks with equal pinned weights.

        Adding a shard moves rows only into the new shard, and only from its own rack. Shards are
        balanced when `num_shards` is a multiple of the total number of racks.
        """
        shards = [
            Shard(
                f"region-{number % num_regions}",
                f"rack-{number // num_regions % racks_per_region}",
                number,
            )
            for number in range(num_shards)
        ]
        paths = [(shard.region, shard.rack) for shard in shards]
        return cls(shards, {path[:depth]: 1.0 for path in paths for depth in (1, 2)})

    def locate(self, key: Column) -> Column:
        """Return a struct of `region`, `rack` and `shard` for each key, including null keys."""
        active_shards = [shard for shard in self.shards if shard.weight > 0]
        levels = [
            {
                (shard.region, shard.rack, shard.number): shard.weight
                for shard in active_shards
            }
        ]
        while len(levels) < len(_LEVELS):
            parent_weights = defaultdict(float)
            for path, weight in levels[0].items():
                parent_weights[path[:-1]] += weight
            levels.insert(
                0,
                {
                    path: self.pinned.get(path, total)
                    for path, total in parent_weights.items()
                },
            )

        node, parents = lit(0), [()]
        for weights in levels:
            node, parents = _select_child(key, node, parents, weights), list(weights)
        level_values = zip(_LEVELS, zip(*parents, strict=True), strict=True)
        return struct(
            *(lit(list(values))[node].alias(level) for level, values in level_values)
        )


def assign_shards(documents: DataFrame, tree: ShardTree, seed: int = 0) -> DataFrame:
    """Add each row's `region`, `rack` and `shard`, based only on `doc_id`, and its `slot`.

    Slots number each shard's rows consecutively from 0, in a deterministic shuffled order. Text
    does not affect shard assignment, so null, empty and long texts are treated alike. Rows with
    the same id, or a null id, share a shard but get distinct slots.
    """
    location = inline(array(tree.locate(col("doc_id"))))
    assigned = packed(documents).select(
        "row", "text", document_hash(seed).alias("draw"), location
    )
    numbered = compute_prefix_sums(assigned, "shard", lit(1)).rows.withColumnRenamed(
        "before", "slot"
    )
    return unpack_rows(numbered, documents)


def write_shards(documents: DataFrame, tree: ShardTree, path: str) -> DataFrame:
    """Write the documents partitioned by region, rack and shard, and return the table."""
    assigned = assign_shards(documents, tree)
    ordered = assigned.repartitionByRange(*_LEVELS, "slot").sortWithinPartitions(
        *_LEVELS, "slot"
    )
    return write_table(ordered, path, _LEVELS)


def _select_child(
    key: Column, parent: Column, parents: Sequence[tuple], weights: Mapping
) -> Column:
    """Return the index in `weights` of the lowest-scoring child of `parents[parent]`."""
    children_by_parent = {path: [] for path in parents}
    for index, path in enumerate(weights):
        children_by_parent[path[:-1]].append(index)
    names = lit(["/".join(map(str, path)) for path in weights])
    rates = lit([float(weight) for weight in weights.values()])

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(names[child], key), 11) + 1) / 2.0**53
        return struct(
            (-log(uniform) / rates[child]).alias("wait"), child.alias("child")
        )

    return array_min(
        transform(lit(list(children_by_parent.values()))[parent], score_child)
    )["child"]
