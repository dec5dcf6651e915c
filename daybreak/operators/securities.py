"""Validate the securities master against attributes inferred from tickers and pools."""

from pyspark.sql import DataFrame

from daybreak.functions.expressions import text
from daybreak.operators.joins import lookup_join

# Tickers with this suffix are listed in Toronto; all others are assumed to be listed in the US.
CANADIAN_SUFFIX = ".TO"


def enrich_securities(securities_master: DataFrame, pools: DataFrame) -> DataFrame:
    """Infer each security's currency, country and asset class, and flag whether currency and class match the master."""
    is_canadian = f"endswith(ticker, {text(CANADIAN_SUFFIX)})"
    currency_expr = f"IF({is_canadian}, 'CAD', 'USD')"
    asset_classes_df = pools.selectExpr("pool_id", "asset_class AS pool_asset_class")
    return lookup_join(securities_master, asset_classes_df, ["pool_id"]).selectExpr(
        "security_id",
        "ticker",
        f"{currency_expr} AS listing_currency",
        f"IF({is_canadian}, 'CA', 'US') AS listing_country",
        "pool_asset_class",
        f"(currency = {currency_expr}) IS TRUE AS currency_agrees",
        "(asset_class = pool_asset_class) IS TRUE AS class_agrees",
    )
