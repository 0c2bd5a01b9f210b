"""Products to recommend to each customer, learned from what customers bought together.

Each product has a list of neighbours: the products that most of its buyers also
bought.  A customer's candidates are the neighbours of its latest purchases, those
that several of them point to first.  The best-selling products that the customer
lacks come after them, so that nobody is left without recommendations.

Profiles and neighbour lists have a fixed length, so the work grows with the number
of customers and purchases, however much one of them bought.  What a customer
already has is checked against all of its purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailkit.operators.orders import PAID
from retailkit.operators.sequence import assign_ids
from retailkit.sources.versions import new_location

PROFILE = 50  # latest products of a customer that say what it likes
NEIGHBOURS = 50  # products that one product points to
RARE = 10  # buyers that a product needs for half of its full weight
PURCHASES = 50_000  # about the purchases whose candidates one task ranks


def purchases(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """``customer_id, product_id, ordered_at`` of every paid line with a known product and order time."""
    paid = orders.where((F.col("status") == PAID) & F.col("created_at").isNotNull() & F.col("customer_id").isNotNull())
    lines = items.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    return lines.join(paid.select(F.col("id").alias("order_id"), "customer_id", F.col("created_at").alias("ordered_at")), "order_id").select(
        "customer_id", "product_id", "ordered_at"
    )


def _first(df: DataFrame, group: str, order: list, n: int, name: str) -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col(name) <= n)


def _neighbours(profiles: DataFrame, ranking: DataFrame) -> DataFrame:
    """``product_id, other_id, weight, popularity``: what buyers of a product also bought, and the rank of that."""
    others = profiles.select("customer_id", F.col("product_id").alias("other_id"))
    pairs = profiles.join(others, "customer_id").where("product_id != other_id").groupBy("product_id", "other_id").agg(F.count("*").alias("both"))
    pairs = pairs.join(ranking.select(F.col("product_id").alias("other_id"), "popularity"), "other_id")
    nearest = _first(pairs, "product_id", [F.desc("both"), "popularity"], NEIGHBOURS, "near")
    buyers = profiles.groupBy("product_id").agg(F.count("*").alias("buyers"))
    # Whole numbers add up to the same sum in any order.
    weight = F.round(F.col("both") * 1_000_000 / (F.col("buyers") + RARE)).cast("bigint")
    return nearest.join(buyers, "product_id").select("product_id", "other_id", weight.alias("weight"), "popularity")


def recommend_products(bought: DataFrame, products: DataFrame, places: int = 10) -> DataFrame:
    """``customer_id, place, product_id``: the best products for every customer in ``bought`` that it has not bought.

    A customer gets fewer than ``places`` only if it lacks fewer products.
    """
    spark = bought.sparkSession
    path = new_location(spark, "purchases")
    bought.groupBy("customer_id", "product_id").agg(F.max("ordered_at").alias("last_at")).write.parquet(path)
    owned = spark.read.parquet(path)
    # Each purchase leads to many candidates, so a task gets a fixed number of purchases, whatever their size.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), owned.count() // PURCHASES)

    sold = owned.groupBy("product_id").agg((-F.count("*")).alias("behind"))
    catalogue = products.select(F.col("id").alias("product_id")).where("product_id IS NOT NULL").distinct().join(sold, "product_id", "left")
    ranking = assign_ids(catalogue.fillna(0, ["behind"]), ["behind", "product_id"], name="popularity").select("product_id", "popularity")

    latest = _first(owned.repartition(tasks, "customer_id"), "customer_id", [F.desc("last_at"), "product_id"], PROFILE, "recent")
    profiles = latest.select("customer_id", "product_id").checkpoint()
    liked = profiles.join(_neighbours(profiles.repartition(tasks, "customer_id"), ranking), "product_id").select("customer_id", F.col("other_id").alias("product_id"), "weight", "popularity")

    # Among the best sellers, as many as a customer has and some more, are enough that it lacks.
    counts = owned.groupBy("customer_id").agg(F.count("*").alias("n"))
    common = counts.select("customer_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n") + places)).alias("popularity"))
    common = common.join(ranking, "popularity").select("customer_id", "product_id", F.lit(0).cast("bigint").alias("weight"), "popularity")

    # What a customer has is among its candidates without a weight, so that one grouping finds and removes it.
    has = owned.select("customer_id", "product_id", F.lit(None).cast("bigint").alias("weight"), F.lit(None).cast("bigint").alias("popularity"))
    candidates = liked.union(common).union(has).repartition(tasks, "customer_id").groupBy("customer_id", "product_id")
    scores = candidates.agg(F.sum("weight").alias("score"), F.max("popularity").alias("popularity"), F.max(F.col("weight").isNull()).alias("has"))
    return _first(scores.where("NOT has"), "customer_id", [F.desc("score"), "popularity"], places, "place").select("customer_id", "place", "product_id")
