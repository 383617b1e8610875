"""Declared schemas of the input and output tables.

Reading with a declared schema keeps types independent of inference and
types the partition columns of hive-style layouts (``year=2015`` comes back
as the integer 2015).
"""

from pyspark.sql import types as T

FACT_COLUMNS = [
    "aggregate_level",
    "trade_flow",
    "year",
    "reporter_iso",
    "partner_iso",
    "commodity_code",
    "trade_value_usd",
]

# Directory keys of the raw tables and of the historic series.
SERIES_PARTITIONS = ["aggregate_level", "trade_flow", "year", "reporter_iso"]

# Key of a series cell within one level.
CELL_KEY = ["trade_flow", "year", "reporter_iso", "partner_iso", "commodity_code"]

# Key of a bilateral product cell once flows sit side by side.
BILATERAL_KEY = ["year", "reporter_iso", "partner_iso", "commodity_code"]

TRADE = T.StructType(
    [
        T.StructField("aggregate_level", T.IntegerType()),
        T.StructField("trade_flow", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("reporter_iso", T.StringType()),
        T.StructField("partner_iso", T.StringType()),
        T.StructField("commodity_code", T.StringType()),
        T.StructField("trade_value_usd", T.DoubleType()),
    ]
)

PRODUCT_CORRELATION = T.StructType(
    [
        T.StructField("sitc1", T.StringType()),
        T.StructField("sitc2", T.StringType()),
        T.StructField("hs92", T.StringType()),
    ]
)

PRODUCT_CODES = T.StructType(
    [
        T.StructField("classification", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

HS_PRODUCT_NAMES = T.StructType(
    [
        T.StructField("hs", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("group_name", T.StringType()),
    ]
)

COUNTRIES = T.StructType(
    [
        T.StructField("country_iso", T.StringType()),
        T.StructField("country_name_english", T.StringType()),
        T.StructField("country_fullname_english", T.StringType()),
        T.StructField("continent_id", T.IntegerType()),
        T.StructField("continent_name_english", T.StringType()),
        T.StructField("customs_union_member", T.BooleanType()),
    ]
)

PALETTE = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("color", T.StringType()),
    ]
)

BILATERAL = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("reporter_iso", T.StringType()),
        T.StructField("partner_iso", T.StringType()),
        T.StructField("commodity_code", T.StringType()),
        T.StructField("trade_value_usd_exp", T.DoubleType()),
        T.StructField("trade_value_usd_imp", T.DoubleType()),
    ]
)

LOOKUP_SCHEMAS = {
    "product_correlation": PRODUCT_CORRELATION,
    "product_codes": PRODUCT_CODES,
    "hs_product_names": HS_PRODUCT_NAMES,
    "countries": COUNTRIES,
    "palette": PALETTE,
}
