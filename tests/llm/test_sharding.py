"""Tests for key distribution, rebalancing and slot assignment in the weighted hash tree."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tallyard.llm import queries
from tallyard.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tallyard.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import make_texts_df
from tests.support import assert_rows_equal, collect_sorted_rows

NUM_KEYS = 30_000
WEIGHTED_SHARDS = [
    Shard(f"region-{n % 3}", f"rack-{n % 2}", n, 1.0 + n % 4) for n in range(12)
]


def collect_shard_assignments(spark, *trees):
    return collect_sorted_rows(
        spark.range(NUM_KEYS), *(tree.locate(col("id")).shard for tree in trees)
    )


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_key_distribution_is_proportional_to_weights(spark):
    shards = [*WEIGHTED_SHARDS, Shard("drained", "rack-0", 12, 0.0)]
    counts = Counter(
        shard for (shard,) in collect_shard_assignments(spark, ShardTree(shards))
    )
    for shard in shards:
        assert counts[shard.number] == pytest.approx(
            NUM_KEYS * shard.weight / 30, rel=0.12
        )


def test_keys_move_only_into_subtrees_that_gained_weight(spark):
    reweighted_shards = [replace(WEIGHTED_SHARDS[0], weight=5.0), *WEIGHTED_SHARDS[1:]]
    paths = [(shard.region, shard.rack, shard.number) for shard in WEIGHTED_SHARDS]
    assignments = collect_shard_assignments(
        spark, ShardTree(WEIGHTED_SHARDS), ShardTree(reweighted_shards)
    )
    moves = {
        (paths[before], paths[after])
        for before, after in assignments
        if before != after
    }
    assert moves
    for before, after in moves:
        divergence_depth = next(
            depth for depth in (1, 2, 3) if before[:depth] != after[:depth]
        )
        assert after[:divergence_depth] == paths[0][:divergence_depth]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40, 41])
def test_adding_shard_moves_keys_only_to_new_shard(spark, count):
    assignments = collect_shard_assignments(
        spark, ShardTree.even(count), ShardTree.even(count + 1)
    )
    target_shards = [after for before, after in assignments if before != after]
    assert set(target_shards) == {count}
    assert len(target_shards) == pytest.approx(NUM_KEYS / (count + 1), rel=0.3)


def test_write_shards_preserves_edge_case_rows(spark, both_plans, tmp_path):
    rows = corpus.make_edge_case_rows() * 3
    documents_df = corpus.with_conflicting_columns(
        make_texts_df(spark, rows), "slot", "Shard"
    )
    corpus.assert_conflicting_columns_preserved(
        write_shards(documents_df, ShardTree.even(3), str(tmp_path))
    )
    written_df = read_table(spark, str(tmp_path))
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    assert_contiguous_slots(collect_sorted_rows(written_df, "shard", "slot"))
    assert len(set(collect_sorted_rows(written_df, "doc_id", "shard"))) == len(
        dict(rows)
    )
    assert assign_shards(make_texts_df(spark, []), ShardTree.even(3)).collect() == []


@pytest.mark.parametrize(
    "shards", [[], WEIGHTED_SHARDS * 2, [replace(WEIGHTED_SHARDS[0], weight=-1.0)]]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_shard_assignment_on_sample_corpus(spark, data_dir, corpus_duck):
    report = queries.shard_assignment(spark, data_dir).collect()
    rows = corpus_duck.sql(
        "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
    ).fetchall()
    assert_rows_equal(
        [row[:3] for row in report],
        [(doc_id, len(payload) + 16, zlib.crc32(payload)) for doc_id, payload in rows],
    )
    assert_contiguous_slots((row.shard, row.slot) for row in report)
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in report
    )
