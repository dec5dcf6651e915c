"""Run days, the date dimension and gaps in the feeds."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from daybreak.functions.dates import (
    date_array_literal,
    day_literal,
    is_business_day,
    prior_business_day,
)
from daybreak.functions.expressions import to_columns, text, string_literals
from daybreak.operators.frames import union_all


def distinct_days(df: DataFrame, column: str = "feed_date") -> list[date]:
    """Collect the distinct dates in ``df`` in ascending order. The result size is bounded by the calendar."""
    return sorted(
        row[0] for row in df.select(column).distinct().collect() if row[0] is not None
    )


def latest_day(df: DataFrame, column: str = "feed_date") -> date | None:
    """Return the latest date in ``df``, or None if it has no dates."""
    return df.agg(F.max(column)).collect()[0][0]


def filter_by_day(feed: DataFrame, day: date | None) -> DataFrame:
    """Return the rows delivered on ``day``. The filter is pushed down to the scan."""
    return feed.filter(f"feed_date = {day_literal(day)}")


def create_days_df(
    spark: SparkSession, days: Iterable[date], column: str = "run_date"
) -> DataFrame:
    """Create a DataFrame with one row per date in ``days``."""
    return spark.sql(f"SELECT explode({date_array_literal(days)}) AS {column}")


def calendar_date_range(df: DataFrame, column: str) -> DataFrame:
    """Return every ``calendar_date`` from the ``first_date`` to the last date in ``df``."""
    bounds = df.agg(
        *to_columns(f"min({column}) AS first_date", f"max({column}) AS last_date")
    )
    return bounds.selectExpr(
        "first_date", "explode(sequence(first_date, last_date)) AS calendar_date"
    )


def business_date_range(df: DataFrame, column: str) -> DataFrame:
    """Return every business day from the first to the last date in ``df``, under the same column name."""
    days = calendar_date_range(df, column)
    return days.filter(is_business_day("calendar_date")).selectExpr(
        f"calendar_date AS {column}"
    )


def build_date_dimension(internal_positions: DataFrame) -> DataFrame:
    """Build the date dimension shared by all fact tables, with one row per calendar date that the book spans."""
    prior_day = prior_business_day("calendar_date")
    return calendar_date_range(internal_positions, "feed_date").selectExpr(
        "year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date) AS date_id",
        "calendar_date",
        "year(calendar_date) AS year",
        "month(calendar_date) AS month",
        "day(calendar_date) AS day",
        f"CAST({is_business_day('calendar_date')} AS INT) AS is_business_day",
        f"IF({prior_day} >= first_date, {prior_day}, NULL) AS prior_business_day",
    )


def count_feed_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows per feed and day."""
    tagged = union_all(
        df.selectExpr(f"{text(feed_name)} AS feed", "feed_date")
        for feed_name, df in feeds.items()
    )
    return tagged.groupBy("feed", "feed_date").agg(expr("count(*) AS row_count"))


def find_missing_days(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find business days on which at least one feed has no rows. A day without internal positions also has no NAV."""
    delivered = count_feed_rows(feeds).drop("row_count")
    return (
        union_all([delivered, business_date_range(delivered, "feed_date")])
        .groupBy("feed_date")
        .agg(
            expr(
                f"array_except(array({string_literals(sorted(feeds))}), collect_set(feed)) AS missing"
            )
        )
        .filter(f"size(missing) > 0 AND {is_business_day('feed_date')}")
        .selectExpr(
            "feed_date AS business_date",
            "array_join(missing, ', ') AS missing_feeds",
            "size(missing) AS missing_count",
            "array_contains(missing, 'internal_positions') AS needs_backfill",
        )
    )
