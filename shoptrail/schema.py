"""Hit field definitions and table schemas."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class HitField(NamedTuple):
    """A hit field's column name, wire name (JSON key and CSV header) and data type."""

    name: str
    wire_name: str
    type: DataType

    @property
    def is_text(self) -> bool:
        return isinstance(self.type, StringType)


# Fields sent by the shop's tracker, in column order. Visitor IDs are strings because
# adjacent 19-digit IDs would collide as doubles.
HIT_FIELDS = (
    HitField("full_visitor_id", "fullVisitorId", StringType()),
    HitField("channel_grouping", "channelGrouping", StringType()),
    HitField("hit_time", "time", TimestampType()),
    HitField("country", "country", StringType()),
    HitField("city", "city", StringType()),
    HitField("total_transaction_revenue", "totalTransactionRevenue", DoubleType()),
    HitField("transaction_count", "transactions", DoubleType()),
    HitField("time_on_site", "timeOnSite", DoubleType()),
    HitField("pageviews", "pageviews", IntegerType()),
    HitField("session_quality_dim", "sessionQualityDim", DoubleType()),
    HitField("visit_date", "date", DateType()),
    HitField("visit_id", "visitId", LongType()),
    HitField("hit_type", "type", StringType()),
    HitField("product_refund_amount", "productRefundAmount", DoubleType()),
    HitField("product_quantity", "productQuantity", DoubleType()),
    HitField("product_price", "productPrice", IntegerType()),
    HitField("product_revenue", "productRevenue", DoubleType()),
    HitField("product_sku", "productSKU", StringType()),
    HitField("product_name", "v2ProductName", StringType()),
    HitField("product_category", "v2ProductCategory", StringType()),
    HitField("product_variant", "productVariant", StringType()),
    HitField("currency_code", "currencyCode", StringType()),
    HitField("item_quantity", "itemQuantity", DoubleType()),
    HitField("item_revenue", "itemRevenue", DoubleType()),
    HitField("transaction_revenue", "transactionRevenue", DoubleType()),
    HitField("transaction_id", "transactionId", StringType()),
    HitField("page_title", "pageTitle", StringType()),
    HitField("search_keyword", "searchKeyword", StringType()),
    HitField("page_path_level1", "pagePathLevel1", StringType()),
    HitField("action_type", "eCommerceAction_type", IntegerType()),
    HitField("action_step", "eCommerceAction_step", IntegerType()),
    HitField("action_option", "eCommerceAction_option", StringType()),
)

HIT_COLUMNS = tuple(field.name for field in HIT_FIELDS)
WIRE_NAMES = tuple(field.wire_name for field in HIT_FIELDS)

# A visit ID is only unique per visitor.
VISIT_KEY = ("full_visitor_id", "visit_id")

# Natural key shared by all duplicates and revisions of a hit.
HIT_KEY = (*VISIT_KEY, "hit_time", "product_sku")

# Uniquely identifies a message within its topic.
MESSAGE_KEY = ("msg_partition", "msg_offset")

# Sentinel that exporters write for a missing value.
PLACEHOLDER = "None"


class Action:
    """The tracker's ``action_type`` codes."""

    PRODUCT_DETAIL = 2
    ADD_TO_CART = 3
    REMOVE_FROM_CART = 4
    CHECKOUT = 5
    PURCHASE = 6
    REFUND = 7


def fields_named(names: Collection[str]) -> tuple[HitField, ...]:
    """Return the hit fields with the given column names, in schema order."""
    return tuple(field for field in HIT_FIELDS if field.name in names)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_HIT_TYPES = {field.name: field.type for field in HIT_FIELDS}

HIT_SCHEMA = _build_schema(**_HIT_TYPES)
STORED_HIT_SCHEMA = _build_schema(**_HIT_TYPES, loaded_at=TimestampType())
INGESTED_HIT_SCHEMA = _build_schema(**_HIT_TYPES, time_on_site_minute=DoubleType())

ENVELOPE_SCHEMA = _build_schema(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    topic=StringType(),
    msg_time=TimestampType(),
    msg_time_type=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
REJECTED_MESSAGE_SCHEMA = StructType(
    [*ENVELOPE_SCHEMA, StructField("reason", StringType())]
)
EXPORT_LINE_SCHEMA = _build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)
ERASURE_REQUEST_SCHEMA = _build_schema(
    request_id=LongType(), full_visitor_id=StringType(), requested_at=TimestampType()
)
RECODE_RULE_SCHEMA = _build_schema(
    recode_id=LongType(),
    field_name=StringType(),
    old_value=StringType(),
    new_value=StringType(),
)
