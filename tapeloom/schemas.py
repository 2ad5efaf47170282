"""Schemas for the messages and the bronze, silver and gold tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BYTES = BinaryType()
FLAG = BooleanType()
DAY = DateType()
INSTANT = TimestampType()
DOUBLE = DoubleType()
LONG = LongType()
TEXT = StringType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, field_names: str) -> StructType:
    """Return the fields of ``schema`` listed in the space-separated ``field_names``, in that order."""
    return StructType([schema[name] for name in field_names.split()])


TICK_KEY = ("symbol", "timestamp")
MESSAGE_KEY = ("partition_id", "msg_offset")
ARRIVAL_ORDER = ("appended_at", *MESSAGE_KEY)

# The nine fields of a tick message.
TICK = build_schema(
    symbol=TEXT,
    price=DOUBLE,
    prev_close=DOUBLE,
    change=DOUBLE,
    change_pct=DOUBLE,
    volume=LONG,
    market_cap=LONG,
    timestamp=TEXT,
    exchange=TEXT,
)
DATED_TICK = build_schema(TICK, date=DAY)

POSITION = build_schema(partition_id=LONG, msg_offset=LONG)
ARRIVAL = build_schema(POSITION, appended_at=INSTANT)
MESSAGE = build_schema(ARRIVAL, key=BYTES, value=BYTES)

BRONZE = build_schema(DATED_TICK, batch_id=LONG)
COMMIT = build_schema(
    version=LONG, committed_at=INSTANT, operation=TEXT, checkpointed=FLAG
)
PROGRESS = build_schema(last_version=LONG)

QUOTE = select_fields(
    DATED_TICK, "symbol price prev_close change change_pct volume timestamp date"
)
INDICATORS = build_schema(
    rsi=DOUBLE,
    macd=DOUBLE,
    macd_signal=DOUBLE,
    macd_histogram=DOUBLE,
    ema_12=DOUBLE,
    ema_26=DOUBLE,
    bb_upper=DOUBLE,
    bb_lower=DOUBLE,
    bb_width=DOUBLE,
    signal=TEXT,
)
SILVER = build_schema(QUOTE, INDICATORS)

# Schemas of the three serving tables, as expected by the dashboards.
STOCK_PRICES = select_fields(
    SILVER, "symbol date price prev_close change change_pct volume timestamp"
)
TECHNICAL_SIGNALS = build_schema(select_fields(SILVER, "symbol date"), INDICATORS)
STOCK_SUMMARY = select_fields(
    SILVER,
    "symbol date price prev_close change change_pct volume rsi macd macd_signal bb_upper bb_lower bb_width signal",
)
