"""Products bought together, with the lift over chance.

A basket is the set of products of one paid order.  Lines are reduced to
distinct (order, product) rows first, so repeated lines neither count twice nor
multiply in the join; the pairs of a basket are counted in a partial
aggregation right after the join that forms them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.operators.orders import PAID
from retailkit.session import checkpoint_dir


def paid_baskets(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct ``order_id, product_id`` of the orders whose status is exactly ``paid``."""
    paid = orders.where(F.col("status") == PAID).select(F.col("id").alias("order_id"))
    return items.select("order_id", "product_id").distinct().join(paid, "order_id", "left_semi")


def bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``product_a, product_b, baskets, baskets_a, baskets_b, lift`` per pair found in one basket.

    ``product_a < product_b``.  The lift is the share of baskets holding both,
    over the share expected if the two were bought independently.  Every pair
    is returned, however rare.
    """
    checkpoint_dir(orders.sparkSession)
    lines = paid_baskets(orders, items).checkpoint()
    total = lines.select("order_id").distinct().count()
    a = lines.select("order_id", F.col("product_id").alias("product_a"))
    b = lines.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    held = lines.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    lift = F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
