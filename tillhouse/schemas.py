"""Explicit schemas for the shop's data. No job infers its input schema."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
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

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Purchases. ``price_at_time`` is a unit price, and bulk-loaded purchases have no id.
PURCHASE_DETAILS = schema(
    customer_id=LONG,
    product_id=STRING,
    seller_id=LONG,
    quantity=INT,
    price_at_time=DOUBLE,
    purchased_at=TIMESTAMP,
)
PURCHASE = schema(schema(purchase_id=STRING), PURCHASE_DETAILS)
DATED_PURCHASE = schema(PURCHASE, purchase_date=DATE)
STREAMED_PURCHASE = schema(schema(msg_offset=LONG), PURCHASE)

# Products and customers, as delivered in files and exports.
PRODUCT = schema(
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    price=DOUBLE,
    stock_quantity=INT,
)
PRODUCT_SNAPSHOT = schema(PRODUCT, snapshot_ts=TIMESTAMP)
CUSTOMER = schema(
    customer_id=LONG,
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    phone=STRING,
    created_at=TIMESTAMP,
)
CUSTOMER_SNAPSHOT = schema(CUSTOMER, snapshot_ts=TIMESTAMP)

# Remaining operational tables.
SELLER = schema(
    seller_id=LONG,
    name=STRING,
    email=STRING,
    phone=STRING,
    address=STRING,
    created_at=TIMESTAMP,
)
CATALOGUE = schema(
    product_id=STRING,
    name=STRING,
    description=STRING,
    category=STRING,
    price=DOUBLE,
    stock=INT,
    image=STRING,
    image_url=STRING,
    seller_id=LONG,
    created_at=TIMESTAMP,
)
LEDGER = schema(
    purchase_id=STRING,
    product_id=STRING,
    customer_id=LONG,
    seller_id=LONG,
    quantity=INT,
    total_price=DOUBLE,
    price_at_time=DOUBLE,
    purchase_ts=TIMESTAMP,
    purchased_at=TIMESTAMP,
)

# Logs. ``msg_offset`` and ``seq`` are unique and define the arrival order.
MESSAGE = schema(msg_offset=LONG, broker_ts=TIMESTAMP, payload=STRING)
SKIPPED_MESSAGE = schema(MESSAGE, kind=STRING, purchase_id=STRING)
ORDER = schema(schema(seq=LONG, received_at=TIMESTAMP), PURCHASE_DETAILS)
REQUEST = schema(
    seq=LONG,
    received_at=TIMESTAMP,
    entity=STRING,
    verb=STRING,
    record_key=STRING,
    body=STRING,
)
REJECTION = schema(
    seq=LONG,
    verb=STRING,
    record_key=STRING,
    reason=STRING,
    bad_fields=ArrayType(STRING),
)
BINARY_FILE = schema(file_key=STRING, modified_at=TIMESTAMP, content=BINARY)

# Sales per category and time window: the stored aggregates and their version history.
WINDOW = schema(
    product_category=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    cnt=LONG,
    total_amount=DOUBLE,
)
WINDOW_VERSION = schema(WINDOW, total_quantity=LONG, processed_at=TIMESTAMP)
DATED_WINDOW = schema(WINDOW_VERSION, window_date=DATE)

PURCHASE_FACT = schema(
    PURCHASE,
    product_name=STRING,
    category=STRING,
    price=DOUBLE,
    stock_quantity=INT,
    purchase_date=DATE,
    purchase_year=INT,
    purchase_month=INT,
    purchase_day=INT,
)

# The three lake datasets, and the columns a file must have to be promoted to STAGE.
DATASETS = {
    "customers": CUSTOMER_SNAPSHOT,
    "products": PRODUCT_SNAPSHOT,
    "purchases": PURCHASE,
}
REQUIRED_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "created_at"],
    "products": PRODUCT.names,
    "purchases": PURCHASE_DETAILS.names,
}

PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "purchases": "purchase_id",
    "sellers": "seller_id",
}

# Relation name -> (child table, parent table). The foreign key has the same name as the parent's primary key.
FOREIGN_KEYS = {
    "purchase_product": ("purchases", "products"),
    "purchase_customer": ("purchases", "customers"),
    "purchase_seller": ("purchases", "sellers"),
    "product_seller": ("products", "sellers"),
}
