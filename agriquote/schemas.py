"""Declared schemas of every stored layer; nothing is inferred."""

from pyspark.sql import types as T

# The seven text columns of a landed raw quote line, in landing order.
RAW_TEXT_COLUMNS = ["price_date", "commodity", "ticker", "raw_price",
                    "volume", "source", "collected_on"]

# Header names of older snapshots (Portuguese), mapped to ours.
LEGACY_HEADER = {
    "data_ref": "price_date",
    "commodity": "commodity",
    "ticker": "ticker",
    "preco_raw": "raw_price",
    "volume": "volume",
    "fonte": "source",
    "data_coleta": "collected_on",
}

RAW_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS])

RAW_LINES = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(RAW_TEXT.fields))

PROCESSED = T.StructType([
    T.StructField("commodity", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType(), False),
    T.StructField("source", T.StringType()),
])

COMMODITY_DIM = T.StructType([
    T.StructField("commodity_id", T.LongType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("unit", T.StringType()),
])

REGION_DIM = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("state", T.StringType()),
])

PRICE = T.DecimalType(10, 2)
VOLUME = T.DecimalType(15, 2)

PRICE_FACTS = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("commodity_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("price", PRICE),
    T.StructField("volume", VOLUME),
    T.StructField("source", T.StringType()),
])

# Declared column limits of the star schema (characters).
COMMODITY_NAME_MAX = 50
COMMODITY_UNIT_MAX = 20
REGION_NAME_MAX = 100
REGION_STATE_MAX = 2
SOURCE_MAX = 50

DEFAULT_REGION = "Chicago / CBOT"
DEFAULT_FACT_SOURCE = "CEPEA"
DEFAULT_BAR_SOURCE = "Yahoo Finance / CBOT"
