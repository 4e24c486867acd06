"""Streaming aggregations over the home feeds and applicant data.

Aggregation state is only a few values per geographic state or column, kept in Spark's state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tallyard.operators.profile import count_missing, with_null_share
from tallyard.plans.market.feeds import BRL_PER_USD, merge_feeds, get_unparsable_rows
from tallyard.plans.market.reports import state_prices
from tallyard.sources.schemas import (
    CANDIDATES,
    DOUBLE,
    HOME_FEED_BRL,
    HOME_FEED_USD,
    LONG,
    ROW_NO,
    TEXT,
    struct,
)
from tallyard.sources.store import AppendTable, KeyedTable
from tallyard.streaming.inbox import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    stream_table,
)


def get_market_prices_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of `start_market_prices`."""
    schema = struct(
        region=TEXT, state=TEXT, homes=LONG, mean_price_usd=DOUBLE, correlation=DOUBLE
    )
    return KeyedTable(spark, f"{output}/state_prices", schema, ["region", "state"])


def null_shares(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of `start_null_shares`."""
    schema = struct(
        column_name=TEXT, row_count=LONG, missing_count=LONG, null_share=DOUBLE
    )
    return KeyedTable(spark, f"{output}/null_shares", schema, ["column_name"])


def start_market_prices(
    spark: SparkSession,
    usd_inbox: str,
    brl_inbox: str,
    output: str,
    rate: float = BRL_PER_USD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Start queries that upsert `state_prices` from both feeds and quarantine unparsable rows."""
    usd_df = stream_table(spark, usd_inbox, HOME_FEED_USD, pace)
    brl_df = stream_table(spark, brl_inbox, HOME_FEED_BRL, pace)
    prices_df = state_prices(merge_feeds(usd_df, brl_df, rate))
    unparsable_df = get_unparsable_rows(usd_df)
    quarantine = AppendTable(spark, f"{output}/quarantine", unparsable_df.schema)
    return [
        _upsert_changes(
            prices_df,
            get_market_prices_table(spark, output),
            pace,
            HOME_FEED_USD,
            HOME_FEED_BRL,
        ),
        for_each_batch(
            unparsable_df, [quarantine], pace, quarantine.append, [HOME_FEED_USD]
        ),
    ]


def start_null_shares(
    spark: SparkSession, inbox: str, output: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that upserts missing-value stats per applicant column into `null_shares`."""
    applicants_df = stream_table(spark, inbox, CANDIDATES, pace).drop(ROW_NO)
    null_shares_df = with_null_share(count_missing(applicants_df)).filter(
        "row_count > 0"
    )
    return _upsert_changes(null_shares_df, null_shares(spark, output), pace, CANDIDATES)


def _upsert_changes(
    aggregated_df: DataFrame,
    table: KeyedTable,
    pace: TriggerConfig,
    *schemas: StructType,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.log.has(label):
            # A replayed batch must still be computed, or its state is not committed.
            batch_df.write.save(format="noop", mode="append")
        else:
            table.upsert(batch_df, label)

    return for_each_batch(aggregated_df, [table], pace, upsert_batch, schemas)
