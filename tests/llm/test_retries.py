"""Corpus results must not change when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from tallyard.llm.jaccard import similar_groups
from tallyard.llm.language_model import BloomModel
from tallyard.llm.mixing import plan_mix, build_ramped_schedule
from tallyard.llm.sharding import ShardTree, assign_shards
from tallyard.llm.substrings import remove_repeats
from tests.llm.corpus import replace_random_words, generate_words
from tests.support import assert_rows_equal, frame, collect_sorted_rows

OPERATORS = {
    "repeats": lambda df: remove_repeats(df).drop("repeats"),
    "groups": similar_groups,
    "scores": lambda df: BloomModel.fit(df).score(df),
    "mix": lambda df: plan_mix(df, build_ramped_schedule(df)),
    "shards": lambda df: assign_shards(df, ShardTree.even(5)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    rows = [
        (
            n,
            " ".join(replace_random_words(generate_words(n % 7, 120), n, 1)),
            "ab"[n % 2],
        )
        for n in range(30)
    ]
    documents_df = frame(spark, "doc_id bigint, text string, source string", rows, 2)
    flaky_df = documents_df.mapInArrow(fail_first_attempt, documents_df.schema)
    assert_rows_equal(
        OPERATORS[name](flaky_df), collect_sorted_rows(OPERATORS[name](documents_df))
    )
