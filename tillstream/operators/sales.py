"""Sales reports: what was sold, unusual amounts, items bought together and the demand to expect."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillstream.functions import exact_money_sum
from tillstream.operators.percentiles import exact_percentiles

LEVELS = {0: "item", 1: "category", 3: "day", 7: "total"}
# Days that a forecast looks back, and how many orders the typical hour counts for next to a category's own.
HISTORY_DAYS, PRIOR_ORDERS = 7, 16.0


@F.arrow_udf(StringType())
def _composed(text: pa.Array) -> pa.Array:
    """Unicode form NFC, which Spark has no function for; each different text of a batch is composed once."""
    labels = text.dictionary_encode()
    composed = pa.array([normalize("NFC", label) for label in labels.dictionary.to_pylist()], pa.string())
    return composed.take(labels.indices)


def clean_label(column: str):
    """A label without outer spaces, in lower case and composed Unicode, so that its spellings count as one."""
    return _composed(F.lower(F.trim(column)))


def daily_sales_report(processed: DataFrame) -> DataFrame:
    """Orders, distinct customers, gross and net revenue per day, category and item, with totals per
    category, per day and overall; ``level`` names what a row adds up.

    ``day`` is the UTC date of the source record.  A null category forms a group of its own.
    """
    sold = processed.select(
        F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int")).alias("day"),
        clean_label("category").alias("category"), clean_label("item").alias("item"), "user_id", "amount", "amount_after_discount")
    day, category, item = (F.col(c) for c in ("day", "category", "item"))
    sets = [[day, category, item], [day, category], [day], []]
    totals = sold.groupingSets(sets, day, category, item).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("customers"),
        exact_money_sum("amount", scale=15).alias("gross"),
        exact_money_sum("amount_after_discount").alias("net"))
    level = F.get(F.array(*[F.lit(LEVELS.get(i)) for i in range(8)]), F.col("_set").cast("int"))
    return totals.select(level.alias("level"), "day", "category", "item", "orders", "customers", "gross", "net")


def amount_outliers(orders: DataFrame, factor: float = 20.0) -> DataFrame:
    """Orders whose amount is more than ``factor`` times their item's median, or less than that part of it.

    ``orders`` has cleaned items.  The median is the smallest amount that at least half of the item's orders
    don't exceed, outliers included.
    """
    usual = exact_percentiles(orders, ["item"], "amount", {"usual_amount": 50})
    compared = orders.join(usual, "item").withColumn("ratio", F.col("amount") / F.col("usual_amount"))
    return compared.where((F.col("ratio") > factor) | (F.col("ratio") < 1 / factor)).select(
        "partition", "offset", "user_id", "item", "amount", "usual_amount", "ratio")


def association_rules(bought: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Rules "who orders these on a day also orders that", for every set of items that reaches both minimums.

    ``bought`` has one row per ``user_id``, ``day`` and ``item``.  Rare items leave their baskets first, so a
    basket is never larger than the number of items that enough baskets hold.
    """
    total = bought.select("user_id", "day").distinct().count()
    common = bought.groupBy("item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") / F.lit(total) >= min_support)
    marked = bought.join(common.select("item", F.col("item").alias("_common")), "item", "left")
    baskets = marked.groupBy("user_id", "day").agg(F.collect_set("_common").alias("items"))
    slack = 1 - 1e-9  # the exact minimums are applied to the rules
    rules = FPGrowth(itemsCol="items", minSupport=min_support * slack, minConfidence=min_confidence * slack).fit(baskets).associationRules
    return rules.where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)).select(
        F.sort_array("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("baskets"), "support", "confidence", "lift")


def hourly_orders(orders: DataFrame) -> DataFrame:
    """Orders per category, day and hour of the day; ``day`` counts from 1970-01-01, in UTC."""
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    timed = orders.select(clean_label("category").alias("category"), F.floor(hour / 24).alias("day"), F.pmod(hour, F.lit(24)).alias("of_day"))
    return timed.groupBy("category", "day", "of_day").agg(F.count(F.lit(1)).alias("orders"))


def _each(first: int, last: int):
    """One row per whole number in a range."""
    return F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long")))


def demand_forecast(hourly: DataFrame) -> DataFrame:
    """Expected orders per category and hour for the day after the last one, and for the last seven days as
    they would have been forecast, next to the true number.

    A forecast looks at the seven days before its own.  It leans on the category's mean in that hour where
    there are many orders, and on the category's level spread like all orders of the day where there are few.
    A null category is one of its own; ``orders`` is null for the day to come.
    """
    last = hourly.agg(F.max("day")).first()[0] or 0
    first, to_come = last - HISTORY_DAYS + 1, last + 1
    slots = hourly.select("category").distinct().select("category", _each(first, to_come).alias("day")).select(
        "category", "day", _each(0, 23).alias("of_day"))
    later = F.explode(F.sequence(F.col("day") + 1, F.col("day") + HISTORY_DAYS))
    before = hourly.select("category", later.alias("day"), "of_day", F.col("orders").alias("recent"))
    filled = slots.unionByName(hourly, allowMissingColumns=True).unionByName(before, allowMissingColumns=True).where(
        F.col("day").between(first, to_come)).groupBy("category", "day", "of_day").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("recent"), F.lit(0)).alias("recent"))

    def recent(*keys: str):
        return F.sum("recent").over(Window.partitionBy(*keys))

    spread = filled.withColumn("typical", F.try_divide(recent("category", "day") * recent("day", "of_day"), recent("day") * HISTORY_DAYS))
    expected = (F.col("recent") + PRIOR_ORDERS) / (PRIOR_ORDERS / F.col("typical") + HISTORY_DAYS)
    return spread.select(
        "category", F.timestamp_seconds((F.col("day") * 24 + F.col("of_day")) * 3600).alias("hour"),
        F.when(F.col("day") < to_come, F.col("orders")).alias("orders"),
        F.when(F.col("typical") > 0, expected).otherwise(0.0).alias("forecast"))
