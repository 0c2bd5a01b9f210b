"""The reporting table of sold lines, and the quarantine of unusable ones.

Both are written by one job into one folder, partitioned by whether the line is
usable and by order month.  So the lines are joined once, readers see both parts
or neither, and a report over some months reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailkit.functions.money import line_cost, line_revenue
from retailkit.functions.months import month_start
from retailkit.operators.orders import PAID, first_orders

STORED_SCHEMA = (
    "order_id bigint, product_id bigint, customer_id bigint, order_date date, cohort_month date, qty int, price decimal(12,4), "
    "discount_pct decimal(5,4), revenue decimal(30,8), cost decimal(30,4), reasons array<string>, usable boolean, order_month date"
)
FACT_COLUMNS = ["order_id", "product_id", "customer_id", "order_date", "cohort_month", "qty", "revenue", "cost", "margin"]
QUARANTINE_COLUMNS = ["order_id", "product_id", "customer_id", "order_date", "qty", "price", "discount_pct", "reasons"]


def sold_lines(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every line of an order with status exactly ``paid``, with all ``reasons`` that make it unusable.

    A missing quantity or price makes a line unusable like one out of range; a
    missing discount is none.
    """
    first = first_orders(orders).select(F.col("customer_id").alias("buyer"), month_start("first_order_at").alias("cohort_month"))
    paid = orders.where(F.col("status") == PAID).select(F.col("id").alias("order_id"), "customer_id", "created_at")
    paid = paid.join(first, F.col("customer_id") == F.col("buyer"), "left")
    catalogue = products.select(F.col("id").alias("known_id"), F.col("cost").alias("unit_cost"))
    lines = items.join(paid, "order_id").join(catalogue, F.col("product_id") == F.col("known_id"), "left")
    rules = {
        "quantity not above 0": F.coalesce(F.col("qty") <= 0, F.lit(True)),
        "price below 0": F.coalesce(F.col("price") < 0, F.lit(True)),
        "discount outside 0 to 1": ~F.coalesce(F.col("discount_pct").between(0, 1), F.lit(True)),
        "unknown product": F.col("known_id").isNull(),
        "no order time": F.col("created_at").isNull(),
    }
    reasons = F.filter(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())), lambda r: r.isNotNull())
    return lines.select(
        "order_id", "product_id", "customer_id", F.to_date("created_at").alias("order_date"), "cohort_month", "qty", "price", "discount_pct",
        line_revenue(F.col("qty"), F.col("price"), F.col("discount_pct")).cast("decimal(30,8)").alias("revenue"),
        line_cost(F.col("qty"), F.col("unit_cost")).cast("decimal(30,4)").alias("cost"),
        reasons.alias("reasons"), (F.size(reasons) == 0).alias("usable"), month_start("created_at").alias("order_month"),
    )


def write_sales(lines: DataFrame, path: str) -> None:
    """Store the sold lines in the new folder ``path``; a heavy month is spread over several files."""
    lines.repartitionByRange("usable", "order_month", "order_id").write.partitionBy("usable", "order_month").parquet(path)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The usable lines with revenue, cost and margin, all exact."""
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(30,8)").alias("margin")
    return spark.read.schema(STORED_SCHEMA).parquet(path).where("usable").select("*", margin).select(*FACT_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The unusable lines as they were, each with every reason."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).where("NOT usable").select(*QUARANTINE_COLUMNS)


def product_sales(facts: DataFrame, products: DataFrame) -> DataFrame:
    """``product_id, orders, customers, units, revenue, margin, top_share`` of every product, unsold ones included.

    ``top_share`` is the part of all revenue that this product and those with at
    least its revenue bring; NULL if nothing was earned.  The running total goes over
    distinct revenues in bands of about a thousandth of their size: one window
    within each band and one over the bands, whose number does not grow with the
    products.
    """
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(24,2)").alias(c)
    sold = facts.groupBy(F.col("product_id").alias("sold_id")).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers"), F.sum("qty").alias("units"), money("revenue"), money("margin")
    )
    rows = products.select(F.col("id").alias("product_id")).join(sold, F.col("product_id") == F.col("sold_id"), "left").drop("sold_id").fillna(0, ["orders", "customers", "units", "revenue", "margin"])

    earned = rows.groupBy(F.col("revenue").alias("level")).agg(F.sum("revenue").alias("earned"))
    earned = earned.withColumn("band", F.when(F.col("level") > 0, F.floor(F.ln(F.col("level").cast("double")) * 1000)))
    within = F.sum("earned").over(Window.partitionBy("band").orderBy(F.desc("level")))
    above = Window.orderBy(F.desc_nulls_last("of")).rowsBetween(Window.unboundedPreceding, -1)
    bands = earned.groupBy(F.col("band").alias("of")).agg(F.sum("earned").alias("held"))
    bands = bands.select("of", F.coalesce(F.sum("held").over(above), F.lit(0)).alias("above"), F.sum("held").over(Window.partitionBy()).alias("total"))
    running = earned.withColumn("within", within).join(bands, F.col("band").eqNullSafe(F.col("of")))
    top = (F.col("within") + F.col("above")).cast("double")
    shares = running.select("level", F.when(F.col("total") != 0, top / F.col("total").cast("double")).alias("top_share"))
    return rows.join(shares, F.col("revenue") == F.col("level")).drop("level")
