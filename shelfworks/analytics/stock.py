"""Stock value, weight and volume analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, when

from shelfworks.analytics.facts import holdings
from shelfworks.functions.aggregates import coalesce_to_zero, total
from shelfworks.functions.books import litres
from shelfworks.functions.money import line_value
from shelfworks.functions.rows import explode_rows_sql
from shelfworks.functions.text import normalize_text
from shelfworks.operators.joins import skew_join, union_all
from shelfworks.operators.ranking import with_running_aggregates, top_k
from shelfworks.reports.figures import aggregate_stock_by_store, sum_units_by_isbn
from shelfworks.sources.shop import Source, open_shop

# Upper thresholds for classes A and B, as cumulative percentages of total stock value.
CLASS_A_SHARE = 80
CLASS_B_SHARE = 95


def reconcile_store_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each store's detail report with its summary.

    The detail total is lower when it deduplicates editions with the same title, price and quantity.
    """
    shop = open_shop(spark, source)
    reconciliation = (
        skew_join(shop.stock(), shop.books("title", "price"), "isbn", "left")
        .groupBy("store_id", "title", "price", "quantity")
        .agg(count("*").alias("editions"))
        .withColumn("hidden_units", expr("(editions - 1) * quantity"))
        .groupBy("store_id")
        .agg(
            F.sum("editions").alias("stock_rows"),
            F.sum(expr("editions - 1")).alias("hidden_rows"),
            F.sum(expr("editions * quantity")).alias("units"),
            F.sum("hidden_units").alias("hidden_units"),
            F.sum(line_value("hidden_units")).alias("hidden_value"),
        )
    )
    metric_cols = coalesce_to_zero(
        "stock_rows", "hidden_rows", "units", "hidden_units", "hidden_value"
    )
    return (
        shop.stores()
        .join(reconciliation, "store_id", "left")
        .select("store_id", *metric_cols)
    )


def stock_value_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate distinct titles, units and stock value at store, city and chain level.

    Units and value are additive across stores. Title counts are not, so distinct ISBNs are counted
    at each level. A ``rollup`` would give the same result but shuffle every stock row three times.
    """
    shop = open_shop(spark, source)
    stores = shop.stores("city").withColumn("city", normalize_text("city"))
    store_totals = aggregate_stock_by_store(spark, shop).join(stores, "store_id")
    levels_sql = explode_rows_sql(
        {
            "scope": "'store'",
            "city": "city",
            "store_id": "store_id",
            "titles": "titles",
        },
        {"scope": "'city'", "city": "city", "store_id": "NULL", "titles": "NULL"},
        {"scope": "'chain'", "city": "NULL", "store_id": "NULL", "titles": "NULL"},
    )
    exploded_totals = store_totals.selectExpr("units", "stock_value", levels_sql)
    city_isbns = skew_join(shop.delivered("stores_inventory"), stores, "store_id")
    city_isbns = city_isbns.select("city", "isbn").distinct()
    city_titles = city_isbns.groupBy(lit("city").alias("scope"), "city").agg(
        count("*").alias("titles")
    )
    chain_titles = city_isbns.selectExpr(
        "'chain' AS scope", "count(DISTINCT isbn) AS titles"
    )
    return (
        union_all([exploded_totals, city_titles, chain_titles])
        .groupBy("scope", "city", "store_id")
        .agg(*[total(name).alias(name) for name in ("titles", "units", "stock_value")])
    )


def store_top_titles(spark: SparkSession, source: Source, places: int = 5) -> DataFrame:
    """Return each store's top books by stock value, with their share of the store total."""
    shop = open_shop(spark, source)
    stock_lines = holdings(shop, "price").select(
        "store_id", "isbn", line_value().alias("line_value")
    )
    stock_lines = stock_lines.filter("line_value > 0")
    store_totals = stock_lines.groupBy("store_id").agg(
        F.sum("line_value").alias("store_value")
    )
    return (
        top_k(stock_lines, "store_id", [desc("line_value"), "isbn"], places)
        .join(store_totals, "store_id")
        .join(shop.books("title"), "isbn")
        .selectExpr(
            "store_id",
            "place",
            "isbn",
            "title",
            "line_value",
            "double(line_value) / double(store_value) AS value_share",
        )
    )


def stock_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank books by stock value and assign ABC classes by cumulative share."""
    shop = open_shop(spark, source)
    book_values = (
        sum_units_by_isbn(shop.stock().filter("quantity > 0"))
        .join(shop.books("price"), "isbn")
        .select(col("isbn").alias("isbn13"), line_value("units").alias("stock_value"))
        .filter("stock_value > 0")
    )
    ranked = with_running_aggregates(
        book_values,
        [desc("stock_value"), "isbn13"],
        place=(F.sum, lit(1)),
        cumulative_value=(F.sum, "stock_value"),
    )
    grand_total = ranked.agg(F.sum("stock_value")).scalar()
    preceding_value_x100 = (col("cumulative_value") - col("stock_value")) * 100
    return ranked.withColumn(
        "abc_class",
        when(preceding_value_x100 < grand_total * CLASS_A_SHARE, "A")
        .when(preceding_value_x100 < grand_total * CLASS_B_SHARE, "B")
        .otherwise("C"),
    )


def store_shelf_load(spark: SparkSession, source: Source) -> DataFrame:
    """Compute stock weight and volume per store, and count units with missing measurements."""
    shop = open_shop(spark, source)
    books = shop.books("weight", "dimensions").select(
        "isbn",
        expr("if(weight > 0, weight, NULL)").alias("grams"),
        litres("dimensions").alias("volume"),
    )
    store_totals = (
        skew_join(shop.stock().filter("quantity > 0"), books, "isbn")
        .groupBy("store_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(expr("quantity * grams / 1000")).alias("kilograms"),
            F.sum(expr("quantity * volume")).alias("litres"),
            F.sum(expr("if(grams IS NULL, quantity, 0)")).alias("unweighed_units"),
            F.sum(expr("if(volume IS NULL, quantity, 0)")).alias("unmeasured_units"),
        )
    )
    metric_cols = coalesce_to_zero(
        "units", "kilograms", "litres", "unweighed_units", "unmeasured_units"
    )
    return (
        shop.stores()
        .join(store_totals, "store_id", "left")
        .select("store_id", *metric_cols)
    )
