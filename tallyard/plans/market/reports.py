"""Statistics and chart tables over merged homes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc, isnotnull, lit

from tallyard.functions.numeric import correlation, round_half_even
from tallyard.operators.charts import box_stats, histogram, map_cells, with_outlier_side
from tallyard.operators.columns import union_all
from tallyard.operators.ranking import with_position
from tallyard.operators.statistics import describe, rank_group_means

# Default region and state for the report's drill-downs.
FOCUS_REGION = "South"
FOCUS_STATE = "Rio Grande do Sul"

MAP_CELL_DEGREES = 0.25

POINT_COLUMNS = ("feed", "row_no", "area_m2", "price_usd")


def build_summary_report(homes: DataFrame, region: str = FOCUS_REGION) -> DataFrame:
    """Report area and price stats, regional mean prices and one region's states in long format."""
    sections = {
        "describe": describe(homes, ["area_m2", "price_usd"]),
        "region": homes.groupBy("region").agg(avg("price_usd").alias("mean_price")),
        region.lower(): compute_state_correlations(
            homes.filter(col("region") == region)
        ).drop("region"),
    }
    return union_all(
        table.withColumnRenamed(table.columns[0], "label")
        .unpivot("label", None, "measure", "value")
        .select(lit(section).alias("section"), "*")
        for section, table in sections.items()
    )


def state_prices(homes: DataFrame) -> DataFrame:
    """Compute home count, mean price and area-price correlation per region and state."""
    return homes.groupBy("region", "state").agg(
        count("*").alias("homes"),
        avg("price_usd").alias("mean_price_usd"),
        correlation("area_m2", "price_usd").alias("correlation"),
    )


def compute_state_correlations(homes: DataFrame) -> DataFrame:
    """Compute home count and area-price correlation (10 decimal places) per non-null state."""
    return state_prices(homes.filter(isnotnull("state"))).select(
        "region",
        "state",
        "homes",
        round_half_even("correlation", 10).alias("correlation"),
    )


def rank_states(homes: DataFrame) -> DataFrame:
    """Rank `compute_state_correlations` rows within each region by descending home count."""
    order_by = [desc("homes"), "state"]
    ranked = with_position(
        compute_state_correlations(homes), order_by, ["region"], data_type="int"
    )
    return ranked.select("region", "state", "homes", "position", "correlation")


def rank_regions(homes: DataFrame) -> DataFrame:
    """Rank regions by mean price in ascending order."""
    ranked = rank_group_means(homes, "region", "price_usd")
    return ranked.withColumnsRenamed({"row_count": "homes", "mean": "mean_price_usd"})


def price_histogram(homes: DataFrame) -> DataFrame:
    """Count homes in ten equal-width price bins."""
    return histogram(homes, "price_usd", into="homes")


def area_box(homes: DataFrame) -> DataFrame:
    """Compute box plot statistics for home area."""
    return box_stats(homes, "area_m2").withColumnRenamed("row_count", "homes")


def find_area_outliers(homes: DataFrame) -> DataFrame:
    """Return homes outside the `area_box` whiskers, with the outlier `side`."""
    flagged = with_outlier_side(homes, "area_m2")
    return flagged.filter(isnotnull("side")).select(*POINT_COLUMNS, "side")


def state_points(
    homes: DataFrame, region: str = FOCUS_REGION, state: str = FOCUS_STATE
) -> DataFrame:
    """Return the area and price of every home in the given state."""
    in_state = (col("region") == region) & (col("state") == state)
    return homes.filter(in_state).select(*POINT_COLUMNS)


def aggregate_prices_by_cell(
    homes: DataFrame, degrees: float = MAP_CELL_DEGREES
) -> DataFrame:
    """Compute home count and mean price per grid cell."""
    mean_price = avg("price_usd").alias("mean_price_usd")
    return map_cells(homes, degrees, count("*").alias("homes"), mean_price)
