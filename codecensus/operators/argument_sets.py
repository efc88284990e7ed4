"""Argument types that methods often take together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.session import staged


def common_argument_sets(arguments: DataFrame, least_methods: int = 3, least_per_thousand: int = 1) -> DataFrame:
    """(others, item, methods, confidence, lift): sets of argument types that often occur together.

    `arguments` has the methods' idkey and arg, as `method_arguments` returns them;
    empty ones are no types. A set counts as frequent from `least_methods` methods and
    `least_per_thousand` of all methods. Each of its types gives a row: how many
    methods take the whole set, which share of the methods with the `others` that is,
    and how many times as high that share is as among all methods.
    """
    methods = arguments.select("idkey").distinct().count()
    baskets = staged(arguments.where("arg <> ''").groupBy("idkey").agg(F.collect_set("arg").alias("items")), "baskets")
    least = max(least_methods, -(-methods * least_per_thousand // 1000))
    # Half a method less keeps the share from being rounded beyond the limit.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, baskets.count())))
    sets = staged(growth.fit(baskets).freqItemsets.where(F.col("freq") >= least)
                  .select(F.array_sort("items").alias("items"), "freq"), "sets")
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("methods"), F.explode("items").alias("item"))
    rules = rules.select(F.array_except("items", F.array("item")).alias("others"), "item", "methods")
    others = sets.select(F.col("items").alias("others"), F.col("freq").alias("with_others"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("with_item"))
    confidence = F.col("methods") / F.col("with_others")
    return rules.join(others, "others").join(single, "item").select(
        "others", "item", "methods", confidence.alias("confidence"),
        (confidence * methods / F.col("with_item")).alias("lift"))
