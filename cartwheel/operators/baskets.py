"""What shoppers put together: product pairs in orders, the fate of carts, and recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import is_type
from cartwheel.operators.marts import purchases
from cartwheel.schema import CART, MONEY_TYPE, PURCHASE, VIEW

REMOVAL = "remove_from_cart"
# Items of a basket that one task pairs with as many others.
PART_ITEMS = 1000
# Baskets are small until they are paired. A fixed number of tasks keeps Spark from gathering them in a few.
PAIR_TASKS = 200


def item_pairs(items: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """a, b and together: how many baskets hold both items, for every two items that share one; a < b.

    ``items`` has distinct rows of basket and item. A large basket is cut into
    parts, and every two parts meet under a key of their own, so that no task pairs more
    than two parts whatever the basket's size.
    """
    sizes = items.groupBy("basket").agg(F.ceil(F.count("*") / part_items).cast("int").alias("parts"))
    placed = items.join(sizes, "basket").withColumn("part", F.pmod(F.xxhash64("item"), "parts").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = placed.select("basket", F.col("item").alias("a"), F.col("part").alias("part_a"), others.alias("part_b"))
    columns = placed.select("basket", F.col("item").alias("b"), F.col("part").alias("part_b"), others.alias("part_a"))
    keys = ["basket", "part_a", "part_b"]
    rows, columns = rows.repartition(PAIR_TASKS, *keys), columns.repartition(PAIR_TASKS, *keys)
    return rows.join(columns, keys).filter("a < b").groupBy("a", "b").agg(F.count("*").alias("together"))


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Every two products that share an order: how often, how often given one of them, and against chance (lift)."""
    items = purchases(clean).filter(F.col("user_session").isNotNull()).select(
        F.col("user_session").alias("basket"), F.col("product_id").alias("item")).distinct()
    orders = items.select(F.count_distinct("basket")).scalar()
    sold = items.groupBy("item").agg(F.count("*").alias("orders"))
    pairs = item_pairs(items).join(sold.toDF("a", "orders_a"), "a").join(sold.toDF("b", "orders_b"), "b")
    together = F.col("together")
    return pairs.select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), together.alias("orders_together"), "orders_a", "orders_b",
        (together / F.col("orders_a")).alias("confidence_ab"), (together / F.col("orders_b")).alias("confidence_ba"),
        (together * orders.cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


def cart_outcomes(clean: DataFrame) -> DataFrame:
    """Cart rows with ``outcome``: time and kind of the next purchase or removal of the product by the user, in any session.

    The next one within the same hour is found by a running minimum over the
    hour. Carts without one take the first of a later hour from a summary with one row
    per hour. So a user and product with any number of events are spread over their hours.
    """
    kind = F.when(is_type(PURCHASE), 0).when(is_type(REMOVAL), 1)
    keys = ["user_id", "product_id"]
    events = clean.filter(is_type(CART) | kind.isNotNull()).withColumns({
        "hour": F.date_trunc("hour", "event_time"),
        "own": F.when(kind.isNotNull(), F.struct(F.col("event_time").alias("time"), kind.alias("kind")))})
    # Latest first: the frame then ends with all rows of the same second.
    coming = Window.partitionBy(*keys, "hour").orderBy(F.desc("event_time"))
    carts = events.withColumn("soon", F.min("own").over(coming)).filter(is_type(CART)).drop("own")
    hours = events.groupBy(*keys, "hour").agg(F.min("own").alias("first"))
    after = Window.partitionBy(*keys).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, "hour", F.min("first").over(after).alias("later")).filter("later IS NOT NULL")
    return carts.join(hours, [*keys, "hour"], "left").withColumn("outcome", F.coalesce("soon", "later")).drop("soon", "later", "hour")


def cart_item_outcomes(clean: DataFrame) -> DataFrame:
    """Per main category: carts that were bought (in the same session or elsewhere), removed or left open."""
    carts = cart_outcomes(clean).withColumns({"bought": F.coalesce(F.col("outcome.kind") == 0, F.lit(False)), "time": F.col("outcome.time")})
    here = purchases(clean).select("user_id", "product_id", F.col("event_time").alias("time"), "user_session").distinct()
    carts = carts.join(here.withColumn("here", F.lit(True)), ["user_id", "product_id", "time", "user_session"], "left")
    bought, here, open_ = F.col("bought"), F.col("here").isNotNull(), F.col("outcome").isNull()
    hours = (F.unix_timestamp("time") - F.unix_timestamp("event_time")) / 3600
    return carts.groupBy("main_category").agg(
        F.count("*").alias("carts"),
        F.count_if(bought & here).alias("bought_in_session"),
        F.count_if(bought & ~here).alias("bought_elsewhere"),
        F.count_if(F.col("outcome.kind") == 1).alias("removed"),
        F.count_if(open_).alias("left_open"),
        F.coalesce(F.sum(F.when(open_, F.col("price"))), F.lit(0)).cast(MONEY_TYPE).alias("left_value"),
        F.avg(F.when(bought, hours)).alias("avg_hours_to_purchase"))


def _best(rows: DataFrame, group: str, score: Column, ties: str, n: int) -> DataFrame:
    """The n rows of each group with the highest score, with product_rank from 1."""
    order = Window.partitionBy(group).orderBy(score.desc(), F.col(ties))
    return rows.withColumn("product_rank", F.row_number().over(order)).filter(F.col("product_rank") <= n)


def product_recommendations(clean: DataFrame, n: int = 10, neighbours: int = 10) -> DataFrame:
    """The n products that each shopper is most likely to buy, learned from views and carts alone.

    A shopper's own products come first, those in the cart before those only
    seen. Then come products that other shoppers put in the cart in the same session as
    these, by how often they did so for each time the product was carted, and last the
    products most seen by all.
    """
    events = clean.filter(is_type(VIEW) | is_type(CART))
    seen = events.groupBy("user_id", "product_id").agg(F.count("*").alias("events"), F.count_if(is_type(CART)).alias("carts"))
    # Below 1 for what was only seen, between 1 and 2 for carts; both grow with the number of events.
    own = F.when(F.col("carts") > 0, 1).otherwise(0) + F.col("events") / (F.col("events") + 1)
    scores = seen.select("user_id", "product_id", (2 + own).alias("score"))

    carted = events.filter(is_type(CART) & (F.col("user_session") != "")).select(
        F.col("user_session").alias("basket"), F.col("product_id").alias("item")).distinct()
    pairs = item_pairs(carted)
    pairs = pairs.select("a", "b", "together").union(pairs.select("b", "a", "together"))
    often = carted.groupBy(F.col("item").alias("a")).agg(F.count("*").alias("times"))
    near = _best(pairs.join(often, "a").withColumn("share", F.col("together") / F.col("times")), "a", F.col("share"), "b", neighbours)
    near = seen.join(near.withColumnRenamed("a", "product_id"), "product_id").groupBy("user_id", F.col("b").alias("product_id")).agg(
        F.sum("share").alias("share")).select("user_id", "product_id", (1 + F.col("share") / (F.col("share") + 1)).alias("score"))

    # A list of n products, so each shopper can take it along.
    popular = seen.groupBy("product_id").agg(F.sum("events").alias("events")).orderBy(F.desc("events"), "product_id").limit(n)
    popular = popular.agg(F.array_sort(F.collect_list(F.struct((-F.col("events")).alias("minus"), "product_id"))).alias("top")).scalar()
    common = seen.select("user_id").distinct().select("user_id", F.posexplode(popular).alias("place", "p")).select(
        "user_id", F.col("p.product_id").alias("product_id"), (1 / (F.col("place") + 2)).alias("score"))

    total = scores.union(near).union(common).groupBy("user_id", "product_id").agg(F.max("score").alias("score"))
    return _best(total, "user_id", F.col("score"), "product_id", n).select("user_id", "product_rank", "product_id", "score")
