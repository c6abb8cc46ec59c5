"""The data model: four table schemas, their primary and foreign keys, and the change feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
INSTANT = TimestampType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(38, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: names, primary key and schema.

    `name` identifies the table in the clean layer, `raw_name` in the raw layer and `csv_kind` in
    the source CSV files. Raw rows with the same key are exact duplicates, except for products,
    where they may conflict.
    """

    name: str
    raw_name: str
    csv_kind: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def attributes(self) -> list[str]:
        """The non-key columns, in schema order."""
        return [name for name in self.schema.names if name not in self.key]

    @property
    def csv_schema(self) -> StructType:
        """The schema of the source CSV files, which have no `recorded_at` column."""
        return StructType(
            [field for field in self.schema if field.name != "recorded_at"]
        )


@dataclass(frozen=True, eq=False)
class Relationship:
    """A foreign key: `column` in the child table references the parent table's primary key."""

    name: str
    child: Table
    parent: Table
    column: str


@dataclass(frozen=True, eq=False)
class ChangeFeed:
    """A change data capture (CDC) feed for a table. Each event is a delete or a full-row upsert."""

    name: str
    table: Table

    @property
    def key(self) -> str:
        return self.table.key[0]

    @property
    def values(self) -> list[str]:
        """The columns that an upsert overwrites."""
        return [name for name in self.table.csv_schema.names if name != self.key]

    @property
    def schema(self) -> StructType:
        metadata_fields = schema_of(
            update_id=ID, **{self.key: ID}, op=TEXT, changed_at=INSTANT
        )
        return StructType(
            [*metadata_fields, *(self.table.schema[name] for name in self.values)]
        )


CUSTOMER = Table(
    name="customer",
    raw_name="raw_customer",
    csv_kind="customer",
    key=("customer_id",),
    schema=schema_of(
        customer_id=ID,
        industry=TEXT,
        job_title=TEXT,
        dob=DATE,
        segment=TEXT,
        owns_car=FLAG,
        state=TEXT,
        valuation=MONEY,
        full_name=TEXT,
        address=TEXT,
    ),
)
PRODUCTS = Table(
    name="products",
    raw_name="raw_product",
    csv_kind="product",
    key=("product_id",),
    schema=schema_of(
        product_id=ID,
        brand=TEXT,
        product_line=TEXT,
        product_class=TEXT,
        product_size=TEXT,
        list_price=MONEY,
        standard_cost=MONEY,
    ),
)
ORDERS = Table(
    name="orders",
    raw_name="raw_orders",
    csv_kind="orders",
    key=("order_id",),
    schema=schema_of(
        order_id=ID,
        customer_id=ID,
        order_date=DATE,
        status=TEXT,
        is_online=FLAG,
        recorded_at=INSTANT,
    ),
)
ORDER_ITEMS = Table(
    name="order_items",
    raw_name="raw_order_items",
    csv_kind="order_items",
    key=("order_id", "item_no"),
    schema=schema_of(
        order_id=ID, item_no=INT, product_id=ID, quantity=INT, recorded_at=INSTANT
    ),
)

# In dependency order: parent tables precede their children.
TABLES = (CUSTOMER, PRODUCTS, ORDERS, ORDER_ITEMS)

ORDER_CUSTOMER = Relationship("order_customer", ORDERS, CUSTOMER, "customer_id")
ITEM_ORDER = Relationship("item_order", ORDER_ITEMS, ORDERS, "order_id")
ITEM_PRODUCT = Relationship("item_product", ORDER_ITEMS, PRODUCTS, "product_id")
RELATIONSHIPS = (ORDER_CUSTOMER, ITEM_ORDER, ITEM_PRODUCT)

ORDER_UPDATES = ChangeFeed("order_updates", ORDERS)
CUSTOMER_UPDATES = ChangeFeed("customer_updates", CUSTOMER)

# Unparsed CSV files, one row per line. `line_id` is the global line number in delivery order;
# `line_no` is the line number within a file (the header is line 1). `content` excludes the line feed.
CSV_LINES = schema_of(line_id=ID, file_name=TEXT, kind=TEXT, line_no=INT, content=TEXT)
