"""Prices of listings with and without each amenity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.functions.numbers import parse_currency
from staykit.functions.text import clean_category


def json_strings(text: str) -> Column:
    """The strings of a column that holds a JSON list of them, NULL for any
    other text. Parsing alone would ignore what follows the list, so it is read
    as the first of two items."""
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    whole = F.schema_of_variant(both).startswith("ARRAY<") & F.try_variant_get(both, "$[1]", "int").eqNullSafe(0)
    whole &= F.try_variant_get(both, "$[2]", "string").isNull()
    first = F.try_variant_get(both, "$[0]", "variant")
    names = F.try_variant_get(both, "$[0]", "array<string>")
    is_list = F.schema_of_variant(first).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(whole & is_list & ~F.exists(names, lambda name: name.isNull()), names)


def amenity_prices(listings: DataFrame) -> DataFrame:
    """For every ``room_type`` and ``amenity`` that one of its listings offers:
    how many offer it and how many don't, and the median price of each side.

    Only listings that name their amenities count. The listings without an
    amenity are never paired with it: the price in their middle is looked up
    among all prices of the room type, past those of listings that have it."""
    price = parse_currency("price")
    rows = listings.select(
        clean_category("room_type").alias("room_type"), F.when(price > 0, price).alias("price"),
        json_strings("amenities").alias("amenities"),
    ).where("amenities IS NOT NULL")
    of_type, up_to = Window.partitionBy("room_type"), Window.partitionBy("room_type").orderBy("price")
    before = Window.unboundedPreceding, -1
    priced = F.when(F.col("price").isNotNull(), F.col("n")).otherwise(0)
    prices = rows.groupBy("room_type", "price").agg(F.count("*").alias("n")).select(
        "room_type", "price", F.sum("n").over(of_type).alias("listings"), F.sum(priced).over(of_type).alias("all_priced"),
        F.coalesce(F.sum(priced).over(up_to.rowsBetween(*before)), F.lit(0)).alias("cheaper"),
    )

    offers = rows.select("room_type", "price", F.explode(F.array_distinct("amenities")).alias("amenity"))
    counts = offers.groupBy("room_type", "amenity", "price").agg(F.count("*").alias("n")).alias("o")
    same = F.expr("o.room_type <=> p.room_type AND o.price <=> p.price")
    of_amenity = Window.partitionBy("room_type", "amenity")
    placed = counts.join(prices.alias("p"), same).select("o.*", "listings", "all_priced", "cheaper").select(
        "*", (F.col("all_priced") - F.sum(priced).over(of_amenity)).alias("others"),
        F.coalesce(F.sum(priced).over(of_amenity.orderBy("price").rowsBetween(*before)), F.lit(0)).alias("cheaper_with"),
    )

    def rank(middle: Column) -> Column:
        """Place among all prices of the ``middle``-th without the amenity."""
        return middle + F.sum(F.when(F.col("cheaper") - F.col("cheaper_with") < middle, priced).otherwise(0))

    middles = [F.expr("(others + 1) div 2"), F.expr("others div 2 + 1")]
    found = placed.groupBy("room_type", "amenity", "listings", "others").agg(
        F.sum("n").alias("listings_with"), F.percentile("price", F.lit(0.5), priced).alias("median_price_with"),
        F.array(*[rank(m) for m in middles]).alias("ranks"),
    )
    asked = found.select("*", F.explode("ranks").alias("rank")).drop("ranks")
    known = prices.where("price IS NOT NULL").select("room_type", (F.col("cheaper") + 1).alias("rank"), "price")
    by_rank = Window.partitionBy("room_type").orderBy("rank")
    looked_up = asked.unionByName(known, allowMissingColumns=True).withColumn("price", F.last("price", ignorenulls=True).over(by_rank))
    return looked_up.where("amenity IS NOT NULL").groupBy("room_type", "amenity").agg(
        F.first("listings_with").alias("listings_with"),
        F.first(F.col("listings") - F.col("listings_with")).alias("listings_without"),
        F.first("median_price_with").alias("median_price_with"),
        F.avg(F.when(F.col("others") > 0, F.col("price"))).alias("median_price_without"),
    )
