"""Star schema table definitions, their column constraints, and the source feed schemas."""

from __future__ import annotations

from dataclasses import dataclass

# Allowed values of the enum columns, in report sort order.
LOYALTY_TIERS = ("bronze", "silver", "gold", "platinum")
AGE_GROUPS = ("18-24", "25-34", "35-44", "45-54", "55-64", "65+")
STORE_TYPES = ("flagship", "standard", "outlet", "online")
CHANNELS = ("POS", "ERP", "E-commerce")
RUN_MODES = ("initial", "incremental")
RUN_STATUSES = ("running", "completed", "failed")

# Quantities and floor areas are unsigned 32-bit integers.
MAX_COUNT = 4_294_967_295


def require_one_of(allowed: tuple[str, ...], value: str) -> None:
    if value not in allowed:
        raise ValueError(f"{value!r} is not one of {', '.join(allowed)}")


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` applies when a source omits the column entirely."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    is_count: bool = False
    default: str | int | bool | None = None


@dataclass(frozen=True)
class TableSchema:
    """A table name and its ordered column definitions."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


@dataclass(frozen=True)
class Table(TableSchema):
    """A fact or dimension table. Its first column is the surrogate key."""

    business_key: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name


@dataclass(frozen=True)
class Feed(TableSchema):
    """A raw source feed that loads into ``target``. Rows with the same ``key`` are duplicates."""

    target: Table
    key: tuple[str, ...]

    @property
    def stored_fields(self) -> list[Field]:
        """Return the warehouse definition of each feed column that is stored or used in lookups."""
        fields_by_name = {field.name: field for field in self.target.fields}
        if self.target is SALES:
            fields_by_name |= {
                table.business_key[0]: table.field(*table.business_key)
                for table in MASTER_TABLES
            }
        return [fields_by_name[name] for name in self.columns if name in fields_by_name]


def _string_field(name: str, max_length: int, **kwargs) -> Field:
    return Field(name, "string", max_length=max_length, **kwargs)


def _enum_field(name: str, allowed: tuple[str, ...], **kwargs) -> Field:
    return Field(name, "string", allowed=allowed, **kwargs)


def _count_field(name: str, **kwargs) -> Field:
    return Field(name, "bigint", is_count=True, **kwargs)


def _raw_fields(**column_types: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, sql_type, required=False) for name, sql_type in column_types.items()
    )


CALENDAR = Table(
    "dim_time",
    (
        Field("time_key", "bigint"),
        Field("full_date", "date"),
        _string_field("day_name", 20),
        _string_field("month_name", 20),
        Field("month_num", "int"),
        Field("quarter", "int"),
        Field("year", "int"),
        Field("is_weekend", "boolean", default=False),
        Field("is_holiday", "boolean", default=False),
        Field("week_of_year", "int"),
    ),
    business_key=("full_date",),
)

CUSTOMERS = Table(
    "dim_customers",
    (
        Field("customer_key", "bigint"),
        _string_field("customer_id", 50),
        _string_field("first_name", 100),
        _string_field("last_name", 100),
        _string_field("email", 255, required=False),
        _string_field("phone", 50, required=False),
        _enum_field("loyalty_tier", LOYALTY_TIERS, default="bronze"),
        _string_field("region", 50),
        _string_field("city", 100),
        _string_field("country", 50, default="USA"),
        _enum_field("age_group", AGE_GROUPS),
        Field("registration_date", "date"),
        Field("is_active", "boolean", default=True),
    ),
    business_key=("customer_id",),
)

PRODUCTS = Table(
    "dim_products",
    (
        Field("product_key", "bigint"),
        _string_field("product_id", 50),
        _string_field("product_name", 255),
        _string_field("category", 100),
        _string_field("subcategory", 100, required=False),
        _string_field("brand", 100),
        Field("unit_cost", "decimal(10,2)"),
        Field("unit_price", "decimal(10,2)"),
        Field("margin_pct", "decimal(5,2)"),
        _string_field("supplier_id", 50, required=False),
        _string_field("supplier_name", 255, required=False),
        Field("is_active", "boolean", default=True),
        Field("introduced_date", "date"),
    ),
    business_key=("product_id",),
)

STORES = Table(
    "dim_stores",
    (
        Field("store_key", "bigint"),
        _string_field("store_id", 50),
        _string_field("store_name", 255),
        _enum_field("store_type", STORE_TYPES),
        _enum_field("channel", CHANNELS),
        _string_field("region", 50),
        _string_field("city", 100),
        _string_field("address", 500, required=False),
        _string_field("country", 50, default="USA"),
        Field("opening_date", "date"),
        _count_field("square_footage", required=False),
        Field("is_active", "boolean", default=True),
    ),
    business_key=("store_id",),
)

SALES = Table(
    "fact_sales",
    (
        Field("sale_key", "bigint"),
        _string_field("transaction_id", 100),
        Field("transaction_date", "date"),
        Field("time_key", "bigint"),
        Field("customer_key", "bigint"),
        Field("product_key", "bigint"),
        Field("store_key", "bigint"),
        _count_field("quantity"),
        Field("unit_price", "decimal(10,2)"),
        Field("net_revenue", "decimal(12,2)"),
        Field("gross_profit", "decimal(12,2)"),
        Field("discount_pct", "decimal(5,2)", default=0),
        Field("discount_amount", "decimal(10,2)", default=0),
        _count_field("return_quantity", default=0),
        _enum_field("source_system", CHANNELS),
        Field("created_at", "timestamp_ntz"),
        Field("updated_at", "timestamp_ntz"),
    ),
    business_key=("product_key", "transaction_id"),
)

MASTER_TABLES = (CUSTOMERS, PRODUCTS, STORES)
DIMENSIONS = (CALENDAR, *MASTER_TABLES)
STAR_TABLES = (*DIMENSIONS, SALES)

# Every feed row carries its sequence number in the feed (lower is earlier) and its batch date.
_ARRIVAL_FIELDS = _raw_fields(arrival_seq="bigint", batch_date="date")
ARRIVAL_COLUMNS = tuple(field.name for field in _ARRIVAL_FIELDS)

CUSTOMER_FEED = Feed(
    "customer_feed",
    _ARRIVAL_FIELDS
    + _raw_fields(
        customer_id="string",
        first_name="string",
        last_name="string",
        email="string",
        phone="string",
        loyalty_tier="string",
        region="string",
        city="string",
        country="string",
        age_group="string",
        registration_date="string",
        is_active="boolean",
    ),
    target=CUSTOMERS,
    key=("customer_id",),
)

PRODUCT_FEED = Feed(
    "product_feed",
    _ARRIVAL_FIELDS
    + _raw_fields(
        product_id="string",
        product_name="string",
        category="string",
        subcategory="string",
        brand="string",
        unit_cost="double",
        unit_price="double",
        margin_pct="double",
        supplier_id="string",
        supplier_name="string",
        is_active="boolean",
        introduced_date="string",
        style_word="string",
        price_tier="string",
    ),
    target=PRODUCTS,
    key=("product_id",),
)

STORE_FEED = Feed(
    "store_feed",
    _ARRIVAL_FIELDS
    + _raw_fields(
        store_id="string",
        store_name="string",
        store_type="string",
        channel="string",
        region="string",
        city="string",
        address="string",
        country="string",
        opening_date="string",
        square_footage="double",
        is_active="boolean",
    ),
    target=STORES,
    key=("store_id",),
)

SALES_FEED = Feed(
    "sales_feed",
    _ARRIVAL_FIELDS
    + _raw_fields(
        transaction_id="string",
        transaction_date="string",
        time_key="bigint",
        customer_id="string",
        product_id="string",
        store_id="string",
        quantity="bigint",
        unit_price="double",
        net_revenue="double",
        gross_profit="double",
        discount_pct="bigint",
        discount_amount="double",
        return_quantity="bigint",
        source_system="string",
    ),
    target=SALES,
    key=("transaction_id", "product_id"),
)

MASTER_FEEDS = (CUSTOMER_FEED, PRODUCT_FEED, STORE_FEED)
FEEDS = (*MASTER_FEEDS, SALES_FEED)

# Unpriced line items from POS terminals and web shops. Rows with the same line_id are duplicates.
TILL_LINES = TableSchema(
    "till_lines",
    _raw_fields(
        line_id="bigint",
        receipt_no="bigint",
        sold_at="timestamp_ntz",
        received_at="timestamp_ntz",
        store_id="string",
        customer_no="bigint",
        product_id="string",
        quantity="bigint",
        discount_pct="decimal(5,2)",
        return_quantity="bigint",
    ),
)

# The 'start' and 'finish' events of load runs, ordered by event_id.
RUN_EVENTS = TableSchema(
    "run_events",
    _raw_fields(
        event_id="bigint",
        run_id="bigint",
        event_type="string",
        event_time="timestamp_ntz",
        run_mode="string",
        source_system="string",
        status="string",
        rows_processed="bigint",
        rows_inserted="bigint",
        rows_updated="bigint",
        error_message="string",
    ),
)

# The fact table is partitioned into periods of consecutive time keys, about a month each. The
# period is derived from time_key alone, so a date range prunes partitions without an extra join.
PERIOD_COLUMN = "sale_period"
DAYS_PER_PERIOD = 32

# Each period is subpartitioned by transaction month. A wrong POS clock can put that far from the
# time key's month, so filters on transaction_date need their own partition column.
MONTH_COLUMN = "transaction_month"
PARTITION_DDL = f"{PERIOD_COLUMN} bigint, {MONTH_COLUMN} date"


def period_of(time_key: str | int) -> str:
    """Return a SQL expression that maps a time key to its fact table partition."""
    return f"({time_key} div {DAYS_PER_PERIOD})"
