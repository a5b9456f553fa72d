"""Column layouts of the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Bronze position line read with every leaf as text; values are cast later so
# that quoted numbers and junk can be handled row by row.
BRONZE_POSITION_SCHEMA = StructType(
    [
        StructField(
            "instrument",
            StructType(
                [
                    StructField("ticker", StringType()),
                    StructField("name", StringType()),
                    StructField("isin", StringType()),
                    StructField("currency", StringType()),
                ]
            ),
        ),
        StructField("createdAt", StringType()),
        StructField("quantity", StringType()),
        StructField("quantityAvailableForTrading", StringType()),
        StructField("quantityInPies", StringType()),
        StructField("currentPrice", StringType()),
        StructField("averagePricePaid", StringType()),
        StructField(
            "walletImpact",
            StructType(
                [
                    StructField("currency", StringType()),
                    StructField("totalCost", StringType()),
                    StructField("currentValue", StringType()),
                    StructField("unrealizedProfitLoss", StringType()),
                    StructField("fxImpact", StringType()),
                ]
            ),
        ),
        StructField("ingested_timestamp", StringType()),
        StructField("ingested_date", StringType()),
    ]
)

# Bronze measure paths and their silver names, in silver column order.
MEASURES = [
    ("avg_price_paid", "averagePricePaid"),
    ("current_price", "currentPrice"),
    ("quantity", "quantity"),
    ("quantity_available_for_trading", "quantityAvailableForTrading"),
    ("quantity_in_pies", "quantityInPies"),
    ("current_value", "walletImpact.currentValue"),
    ("fx_impact", "walletImpact.fxImpact"),
    ("total_cost", "walletImpact.totalCost"),
    ("unrealized_profit_loss", "walletImpact.unrealizedProfitLoss"),
]

SILVER_SCHEMA = StructType(
    [
        StructField("account_id", LongType()),
        StructField("name", StringType()),
        StructField("ticker", StringType()),
        StructField("isin", StringType()),
        StructField("created_at", TimestampType()),
        StructField("asset_currency", StringType()),
        StructField("avg_price_paid", DoubleType()),
        StructField("current_price", DoubleType()),
        StructField("quantity", DoubleType()),
        StructField("quantity_available_for_trading", DoubleType()),
        StructField("quantity_in_pies", DoubleType()),
        StructField("account_currency", StringType()),
        StructField("current_value", DoubleType()),
        StructField("fx_impact", DoubleType()),
        StructField("total_cost", DoubleType()),
        StructField("unrealized_profit_loss", DoubleType()),
        StructField("ingested_timestamp", TimestampType()),
        StructField("ingested_date", DateType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Closing measures carried into the daily fact, in fact column order.
FACT_MEASURES = [
    "asset_currency",
    "avg_price_paid",
    "close_price",
    "quantity",
    "current_value",
    "fx_impact",
    "total_cost",
    "unrealized_profit_loss",
]

FACT_SCHEMA = StructType(
    [
        StructField("account_id", LongType()),
        StructField("ticker", StringType()),
        StructField("ingested_date", DateType()),
        StructField("ingested_timestamp", TimestampType()),
        StructField("asset_currency", StringType()),
        StructField("avg_price_paid", DoubleType()),
        StructField("close_price", DoubleType()),
        StructField("quantity", DoubleType()),
        StructField("current_value", DoubleType()),
        StructField("fx_impact", DoubleType()),
        StructField("total_cost", DoubleType()),
        StructField("unrealized_profit_loss", DoubleType()),
        StructField("open_price", DoubleType()),
        StructField("unrealized_profit_loss_pct", DoubleType()),
        StructField("price_change", DoubleType()),
        StructField("daily_return_pct", DoubleType()),
        StructField("date_id", LongType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

DIM_ASSET_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("sector", StringType()),
        StructField("industry", StringType()),
        StructField("asset_type", StringType()),
        StructField("is_etf", BooleanType()),
    ]
)
DIM_ASSET_COLUMNS = [f.name for f in DIM_ASSET_SCHEMA.fields]

DIM_DATE_SCHEMA = StructType(
    [
        StructField("date_id", LongType()),
        StructField("full_date", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("month_name", StringType()),
        StructField("day", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("day_name", StringType()),
        StructField("quarter", IntegerType()),
        StructField("is_weekend", BooleanType()),
    ]
)
DIM_DATE_COLUMNS = [f.name for f in DIM_DATE_SCHEMA.fields]

MARKS_SCHEMA = StructType(
    [
        StructField("job", StringType()),
        StructField("last_processed_date", DateType()),
        StructField("committed_at", TimestampType()),
    ]
)

MAPPING_ENTRY_FIELDS = ["broker_ticker", "name", "sector", "industry", "asset_type"]
