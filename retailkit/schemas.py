"""Declared schemas and rules of the stored retail and portfolio tables.

Every table is read under an explicit schema: nothing is inferred.  The
declarations below are the single source for the loaders, the data-quality
checks and the append job, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """Schema, key, references and value rules of one stored table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    references: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    max_length: tuple[tuple[str, int], ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)  # column -> SQL expression
    numbered_by: tuple[str, ...] = ()  # if set, appended rows without a key get the next numbers, in this order

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


CUSTOMERS = TableSpec(
    "customers",
    _struct(("id", LONG), ("referrer_id", LONG), ("created_at", TS)),
    key=("id",),
    required=("created_at",),
    references=(("referrer_id", "customers", "id"),),
    defaults={"created_at": "now"},
)
PRODUCTS = TableSpec(
    "products",
    _struct(("id", LONG), ("cost", T.DecimalType(12, 4))),
    key=("id",),
    required=("cost",),
)
SHOP_ORDERS = TableSpec(
    "shop_orders",
    _struct(("id", LONG), ("customer_id", LONG), ("status", STR), ("created_at", TS)),
    key=("id",),
    required=("customer_id", "status", "created_at"),
    references=(("customer_id", "customers", "id"),),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    _struct(
        ("order_id", LONG),
        ("product_id", LONG),
        ("qty", INT),
        ("price", T.DecimalType(12, 4)),
        ("discount_pct", T.DecimalType(5, 4)),
    ),
    key=("order_id", "product_id"),
    required=("order_id", "product_id", "qty", "price"),
    references=(("order_id", "shop_orders", "id"), ("product_id", "products", "id")),
    defaults={"discount_pct": "0"},
)
PAYMENTS = TableSpec(
    "payments",
    _struct(("order_id", LONG), ("amount", T.DecimalType(12, 2)), ("paid_at", TS)),
    key=("order_id", "paid_at"),
    required=("order_id", "amount", "paid_at"),
    references=(("order_id", "shop_orders", "id"),),
)
WEB_EVENTS = TableSpec(
    "web_events",
    _struct(("id", LONG), ("customer_id", LONG), ("happened_at", TS), ("payload", STR)),
    key=("id",),
    required=("customer_id", "happened_at", "payload"),
    references=(("customer_id", "customers", "id"),),
    defaults={"happened_at": "now"},
    numbered_by=("happened_at", "customer_id", "payload"),
)
PEOPLE = TableSpec(
    "people",
    _struct(
        ("id", LONG),
        ("full_name", STR),
        ("headline", STR),
        ("location", STR),
        ("employment_type", STR),
        ("years_experience", INT),
        ("summary", STR),
    ),
    key=("id",),
    required=("id", "full_name", "headline", "location", "employment_type", "years_experience", "summary"),
    max_length=(("full_name", 100), ("headline", 200), ("location", 100), ("employment_type", 50)),
)
SKILLS = TableSpec(
    "skills",
    _struct(
        ("id", LONG),
        ("person_id", LONG),
        ("name", STR),
        ("level", INT),
        ("years", INT),
        ("last_used", DATE),
    ),
    key=("id",),
    required=("person_id", "name", "level", "years"),
    references=(("person_id", "people", "id"),),
    max_length=(("name", 80),),
)
PROJECTS = TableSpec(
    "projects",
    _struct(
        ("id", LONG),
        ("person_id", LONG),
        ("title", STR),
        ("role", STR),
        ("domain", STR),
        ("start_date", DATE),
        ("end_date", DATE),
        ("outcome", STR),
        ("tech_stack", STR),
    ),
    key=("id",),
    required=("person_id", "title", "role", "start_date"),
    references=(("person_id", "people", "id"),),
    max_length=(("title", 160), ("role", 100), ("domain", 100)),
)

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (CUSTOMERS, PRODUCTS, SHOP_ORDERS, ORDER_ITEMS, PAYMENTS, WEB_EVENTS, PEOPLE, SKILLS, PROJECTS)
}

# Value rules: (table, rule name, SQL predicate that a valid row satisfies).
# A NULL value passes, as a CHECK constraint lets NULL through.
VALUE_RULES: tuple[tuple[str, str, str], ...] = (
    ("order_items", "qty_positive", "qty > 0"),
    ("order_items", "price_non_negative", "price >= 0"),
    ("order_items", "discount_range", "discount_pct BETWEEN 0 AND 1"),
    ("payments", "amount_non_negative", "amount >= 0"),
    ("skills", "level_range", "level BETWEEN 1 AND 5"),
    ("skills", "years_non_negative", "years >= 0"),
)

# Type-2 campaign history kept per customer.
HISTORY_SCHEMA = _struct(
    ("customer_id", LONG),
    ("campaign", STR),
    ("valid_from", TS),
    ("valid_to", TS),
    ("current", BOOL),
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
CAMPAIGN_HISTORY = TableSpec(
    "customer_campaign_history",
    HISTORY_SCHEMA,
    key=("customer_id", "campaign", "valid_from"),
    required=("customer_id", "campaign", "valid_from", "current"),
    references=(("customer_id", "customers", "id"),),
    defaults={"current": "true"},
)

# Columns of the cohort lifetime-value report and its stored snapshot.
LTV_COLUMNS = [
    "cohort_month",
    "campaign",
    "customers",
    "orders",
    "revenue",
    "margin",
    "rev_ma3",
    "mar_ma3",
    "m0",
    "m1",
    "m2",
    "m3",
    "direct_refs",
    "indirect_refs",
]

PROFILES = ("postgres", "mysql", "sqlserver")


def check_profile(profile: str) -> str:
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    return profile
