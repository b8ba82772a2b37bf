"""Business KPIs over the fact table and its dimensions.

Conventions shared by every report: revenue is the sum of ``TotalAmount``
(nulls ignored, 0.00 when there is nothing to add up) and orders are distinct
``OrderID`` values.  Dimension attributes are the current ones, exact text.

Plans aggregate the fact first, to one row per store, product, customer or
order, and join dimensions to those much smaller results.  Dimension joins are
left to adaptive execution, which broadcasts a dimension once its real size is
known to be small and otherwise shuffles; hot keys (the flagship store, the
walk-in account) are reduced by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions.text import unicode_trim
from tillhouse.plans.facts import fact_filter
from tillhouse.session import stored

REVENUE_TYPE = T.DecimalType(28, 2)


def revenue(col: str = "TotalAmount") -> Column:
    """Sum of a money column, 0.00 when there is nothing to add up."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(REVENUE_TYPE)


def orders() -> Column:
    return F.count_distinct("OrderID")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _zero(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast(REVENUE_TYPE).alias(col)


def kpi_headline(fact: DataFrame) -> DataFrame:
    """Total revenue, orders, lines, units and average order value."""
    return fact.agg(
        revenue().alias("total_revenue"),
        orders().alias("total_orders"),
        F.count(F.lit(1)).alias("total_lines"),
        F.sum("Quantity").cast("long").alias("total_units"),
    ).withColumn("avg_order_value", ratio(F.col("total_revenue"), F.col("total_orders")))


def kpi_store_revenue(fact: DataFrame, dim_store: DataFrame, n: int | None = None) -> DataFrame:
    """Stores ranked by revenue; equal revenues share a rank.  ``n`` keeps ranks up to n."""
    per_store = fact.groupBy("StoreID").agg(revenue().alias("revenue"), orders().alias("orders"))
    ranked = (
        per_store.join(dim_store.select("StoreID", "StoreName"), "StoreID", "left")
        .withColumn("revenue_rank", F.rank().over(Window.orderBy(F.desc("revenue"))).cast("int"))
        .select("StoreID", "StoreName", "revenue", "orders", "revenue_rank")
    )
    return ranked.where(F.col("revenue_rank") <= n) if n is not None else ranked


def _tier(fact: DataFrame, dim_loyalty: DataFrame) -> DataFrame:
    """Fact rows with the TierLevel of the program held at the time of sale ('None' without one)."""
    tiers = dim_loyalty.select("LoyalityProgramID", "TierLevel")
    return fact.join(tiers, "LoyalityProgramID", "left").withColumn(
        "TierLevel", F.when(F.col("LoyalityProgramID").isNull(), F.lit("None")).otherwise(F.col("TierLevel"))
    )


def kpi_loyalty_repeat_sales(fact: DataFrame, dim_loyalty: DataFrame) -> DataFrame:
    """Per tier: orders and revenue, and those after each customer's first purchase.

    A customer's first purchase is its least (OrderDate, OrderID).  It is one
    aggregate per customer, stored and joined back on CustomerID, so that
    adaptive execution can split a customer with a large share of the rows.
    """
    first = stored(fact.groupBy("CustomerID").agg(F.min(F.struct("OrderDate", "OrderID")).alias("_first")))
    rows = _tier(fact, dim_loyalty).join(first, "CustomerID").withColumn(
        "_repeat", F.struct("OrderDate", "OrderID") > F.col("_first")
    )
    return rows.groupBy("TierLevel").agg(
        orders().alias("orders"),
        F.count_distinct(F.when(F.col("_repeat"), F.col("OrderID"))).alias("repeat_orders"),
        revenue().alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("_repeat"), F.col("TotalAmount"))), F.lit(0)).cast(REVENUE_TYPE).alias("repeat_revenue"),
    ).withColumn("repeat_share", ratio(F.col("repeat_revenue"), F.col("revenue")))


def _per_product(fact: DataFrame, dim_product: DataFrame, *aggs: Column) -> DataFrame:
    return fact.groupBy("ProductID").agg(*aggs).join(dim_product, "ProductID", "left")


def kpi_category_profit(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Categories ranked by contribution: OrderAmount - DiscountAmount - ShippingCost (a proxy)."""
    complete = F.col("OrderAmount").isNotNull() & F.col("DiscountAmount").isNotNull() & F.col("ShippingCost").isNotNull()
    margin = F.when(complete, F.col("OrderAmount") - F.col("DiscountAmount") - F.col("ShippingCost"))
    per_product = _per_product(
        fact, dim_product, F.sum(margin).alias("_c"), F.sum("TotalAmount").alias("_r")
    )
    return (
        per_product.groupBy("Category")
        .agg(revenue("_c").alias("contribution"), revenue("_r").alias("revenue"))
        .withColumn("contribution_rank", F.rank().over(Window.orderBy(F.desc("contribution"))).cast("int"))
    )


DISCOUNT_BANDS = ["none", "up_to_5pct", "up_to_10pct", "above_10pct", "unknown"]


def discount_band(discount: Column, amount: Column) -> Column:
    """Band of discount / amount, compared exactly with decimal arithmetic."""
    d, a = discount, amount
    unknown = d.isNull() | a.isNull() | (a == 0) | ((d != 0) & (F.signum(d) != F.signum(a)))
    return (
        F.when(unknown, F.lit("unknown"))
        .when(d == 0, F.lit("none"))
        .when(F.abs(d) * 20 <= F.abs(a), F.lit("up_to_5pct"))
        .when(F.abs(d) * 10 <= F.abs(a), F.lit("up_to_10pct"))
        .otherwise(F.lit("above_10pct"))
    )


def kpi_discount_effect(fact: DataFrame) -> DataFrame:
    """Rows, units, revenue and mean sale for each discount-rate band, empty bands included."""
    spark = fact.sparkSession
    bands = spark.createDataFrame([(b,) for b in DISCOUNT_BANDS], "band string")
    per_band = fact.groupBy(discount_band(F.col("DiscountAmount"), F.col("OrderAmount")).alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("Quantity").alias("units"),
        revenue().alias("revenue"),
        F.avg(F.col("TotalAmount").cast("double")).alias("mean_sale"),
    )
    return bands.join(F.broadcast(per_band), "band", "left").select(
        "band",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        _zero("revenue"),
        "mean_sale",
    )


def _calendar_years(dim_date: DataFrame) -> DataFrame:
    return dim_date.groupBy("Year").agg(F.count(F.lit(1)).cast("int").alias("calendar_days"))


def _fact_by_year(fact: DataFrame) -> DataFrame:
    return fact.groupBy("Year").agg(revenue().alias("revenue"), orders().alias("orders"))


def kpi_yearly_performance(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, orders, calendar days and revenue rank of every calendar year."""
    years = _calendar_years(dim_date).join(_fact_by_year(fact), "Year", "left")
    return years.select(
        "Year", _zero("revenue"), F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "calendar_days"
    ).withColumn("revenue_rank", F.rank().over(Window.orderBy(F.desc("revenue"))).cast("int"))


def kpi_weekday_weekend(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Weekday against weekend: revenue, orders and revenue per calendar day."""
    spark = fact.sparkSession
    flags = spark.createDataFrame([(False,), (True,)], "IsWeekend boolean")
    days = dim_date.groupBy("IsWeekend").agg(F.count(F.lit(1)).cast("int").alias("calendar_days"))
    sales = fact.groupBy(F.dayofweek("OrderDate").isin(1, 7).alias("IsWeekend")).agg(
        revenue().alias("revenue"), orders().alias("orders")
    )
    return (
        flags.join(F.broadcast(days), "IsWeekend", "left")
        .join(F.broadcast(sales), "IsWeekend", "left")
        .select(
            "IsWeekend",
            _zero("revenue"),
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            F.coalesce("calendar_days", F.lit(0)).cast("int").alias("calendar_days"),
        )
        .withColumn("revenue_per_day", ratio(F.col("revenue"), F.col("calendar_days")))
    )


def _per_store_order(fact: DataFrame) -> DataFrame:
    """One row per (StoreID, OrderID) with its revenue: the input of store-level reports."""
    return fact.groupBy("StoreID", "OrderID").agg(F.sum("TotalAmount").alias("_r"))


def kpi_region_performance(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per store region: revenue, orders, active stores and revenue per store."""
    rows = _per_store_order(fact).join(dim_store.select("StoreID", "StoreRegion"), "StoreID", "left")
    return (
        rows.groupBy("StoreRegion")
        .agg(revenue("_r").alias("revenue"), orders().alias("orders"), F.count_distinct("StoreID").alias("stores"))
        .withColumn("revenue_per_store", ratio(F.col("revenue"), F.col("stores")))
    )


def kpi_store_type_performance(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per store format: stores, revenue, orders, average order value and revenue per store."""
    rows = _per_store_order(fact).join(dim_store.select("StoreID", "StoreType"), "StoreID", "left")
    return (
        rows.groupBy("StoreType")
        .agg(F.count_distinct("StoreID").alias("stores"), revenue("_r").alias("revenue"), orders().alias("orders"))
        .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))
        .withColumn("revenue_per_store", ratio(F.col("revenue"), F.col("stores")))
    )


def kpi_category_brand_share(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each brand's revenue and its share of its category and of all revenue."""
    per = _per_product(fact, dim_product, F.sum("TotalAmount").alias("_r"))
    brands = per.groupBy("Category", "Brand").agg(revenue("_r").alias("revenue"))
    return brands.select(
        "Category",
        "Brand",
        "revenue",
        ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy("Category"))).alias("category_share"),
        ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())).alias("total_share"),
    )


def _days_in_year(year: Column) -> Column:
    return F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1)))


def kpi_yoy(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Year-over-year revenue change for every calendar year; partial years flagged."""
    years = _calendar_years(dim_date).join(_fact_by_year(fact).select("Year", "revenue"), "Year", "left")
    w = Window.orderBy("Year")
    return years.select(
        "Year",
        _zero("revenue"),
        (F.col("calendar_days") < _days_in_year(F.col("Year"))).alias("partial_year"),
    ).select(
        "Year",
        "revenue",
        F.lag("revenue").over(w).alias("prev_revenue"),
        (F.col("revenue") - F.lag("revenue").over(w)).cast(REVENUE_TYPE).alias("yoy_change"),
        ratio(F.col("revenue") - F.lag("revenue").over(w), F.lag("revenue").over(w)).alias("yoy_pct"),
        "partial_year",
    )


def calendar_months(dim_date: DataFrame) -> DataFrame:
    """(Year, Month, partial_month) for every month the calendar touches."""
    return dim_date.groupBy("Year", "Month").agg(
        (F.count(F.lit(1)) < F.dayofmonth(F.last_day(F.min("FullDate")))).alias("partial_month")
    )


def kpi_mom(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Month-over-month revenue change for every calendar month; empty months count as 0."""
    sales = fact.groupBy("Year", F.month("OrderDate").alias("Month")).agg(revenue().alias("revenue"))
    months = calendar_months(dim_date).join(sales, ["Year", "Month"], "left")
    w = Window.orderBy("Year", "Month")
    prev = F.lag("revenue").over(w)
    return months.select("Year", "Month", _zero("revenue"), "partial_month").select(
        "Year",
        "Month",
        "revenue",
        prev.alias("prev_revenue"),
        (F.col("revenue") - prev).cast(REVENUE_TYPE).alias("mom_change"),
        ratio(F.col("revenue") - prev, prev).alias("mom_pct"),
        "partial_month",
    )


def kpi_loyalty_tier_revenue(fact: DataFrame, dim_loyalty: DataFrame) -> DataFrame:
    """Revenue, orders, customers and revenue share per tier held at the time of sale."""
    per = _tier(fact, dim_loyalty).groupBy("TierLevel").agg(
        revenue().alias("revenue"), orders().alias("orders"), F.count_distinct("CustomerID").alias("customers")
    )
    return per.withColumn("revenue_share", ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())))


def kpi_shipping_impact(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per category: net sales, shipping, margin after shipping and shipping's share."""
    complete = fact.where(
        F.col("OrderAmount").isNotNull() & F.col("DiscountAmount").isNotNull() & F.col("ShippingCost").isNotNull()
    )
    per = _per_product(
        complete,
        dim_product,
        F.sum(F.col("OrderAmount") - F.col("DiscountAmount")).alias("_net"),
        F.sum("ShippingCost").alias("_ship"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return (
        per.groupBy("Category")
        .agg(revenue("_net").alias("net_sales"), revenue("_ship").alias("shipping"), F.sum("_rows").cast("long").alias("rows"))
        .select(
            "Category",
            "net_sales",
            "shipping",
            (F.col("net_sales") - F.col("shipping")).cast(REVENUE_TYPE).alias("margin_after_shipping"),
            ratio(F.col("shipping"), F.col("net_sales")).alias("shipping_share"),
            "rows",
        )
    )


def kpi_customer_summary(fact: DataFrame) -> DataFrame:
    """Per customer: orders, lines, revenue, first and last purchase, average order value."""
    return fact.groupBy("CustomerID").agg(
        orders().alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        revenue().alias("revenue"),
        F.min("OrderDate").alias("first_purchase"),
        F.max("OrderDate").alias("last_purchase"),
    ).withColumn("avg_order_value", ratio(F.col("revenue"), F.col("orders")))


def kpi_store_summary(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per store: customers, orders, revenue, selling days, first and last sale."""
    per = fact.groupBy("StoreID").agg(
        orders().alias("orders"),
        F.count_distinct("CustomerID").alias("customers"),
        revenue().alias("revenue"),
        F.count_distinct("OrderDate").alias("selling_days"),
        F.min("OrderDate").alias("first_sale"),
        F.max("OrderDate").alias("last_sale"),
    )
    return per.join(dim_store.select("StoreID", "StoreName", "StoreRegion"), "StoreID", "left").select(
        "StoreID", "StoreName", "StoreRegion", "orders", "customers", "revenue", "selling_days",
        "first_sale", "last_sale", ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
    )


def _month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def kpi_region_monthly(fact: DataFrame, dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each region's revenue and orders per calendar month, with month-over-month change.

    The region-month grid is generated, not joined: each region row expands
    the calendar's month span (two scalar subqueries over the calendar).
    """
    first = dim_date.select(_month_start(F.min("FullDate"))).scalar()
    last = dim_date.select(_month_start(F.max("FullDate"))).scalar()
    rows = _per_store_order_month(fact).join(dim_store.select("StoreID", "StoreRegion"), "StoreID", "left")
    sales = rows.groupBy("StoreRegion", "_m").agg(revenue("_r").alias("revenue"), orders().alias("orders"))
    regions = rows.select("StoreRegion").distinct()
    grid = regions.select("StoreRegion", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    w = Window.partitionBy("StoreRegion").orderBy("_m")
    prev = F.lag("revenue").over(w)
    return (
        grid.join(sales, ["StoreRegion", "_m"], "left")
        .select("StoreRegion", "_m", _zero("revenue"), F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
        .select(
            "StoreRegion",
            F.year("_m").alias("Year"),
            F.month("_m").alias("Month"),
            "revenue",
            "orders",
            prev.alias("prev_revenue"),
            ratio(F.col("revenue") - prev, prev).alias("mom_pct"),
        )
    )


def _per_store_order_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("StoreID", "OrderID", _month_start(F.col("OrderDate")).alias("_m")).agg(
        F.sum("TotalAmount").alias("_r")
    )


def kpi_top_products(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by revenue in each category (ties by ProductID)."""
    per = _per_product(fact, dim_product, revenue().alias("revenue"), F.sum("Quantity").cast("long").alias("units"))
    w = Window.partitionBy("Category").orderBy(F.desc("revenue"), F.asc("ProductID"))
    return (
        per.withColumn("product_rank", F.row_number().over(w).cast("int"))
        .where(F.col("product_rank") <= n)
        .select("Category", "product_rank", "ProductID", "ProductName", "revenue", "units")
    )


def kpi_new_returning_monthly(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each month's customers and revenue split into first-time and returning.

    Facts are reduced to one row per customer and month, and to each
    customer's first month; the two customer-keyed results are joined.
    """
    per_month = fact.groupBy("CustomerID", "Year", F.month("OrderDate").alias("Month")).agg(
        F.sum("TotalAmount").alias("_r"), F.min("OrderDate").alias("_d")
    )
    first = per_month.groupBy("CustomerID").agg(F.min("_d").alias("_first"))
    tagged = per_month.join(first, "CustomerID").withColumn(
        "_new", (F.year("_first") == F.col("Year")) & (F.month("_first") == F.col("Month"))
    )
    sales = tagged.groupBy("Year", "Month").agg(
        F.count_if("_new").alias("new_customers"),
        F.count_if(~F.col("_new")).alias("returning_customers"),
        F.sum(F.when(F.col("_new"), F.col("_r"))).alias("new_revenue"),
        F.sum(F.when(~F.col("_new"), F.col("_r"))).alias("returning_revenue"),
    )
    return calendar_months(dim_date).join(sales, ["Year", "Month"], "left").select(
        "Year",
        "Month",
        F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers"),
        F.coalesce("returning_customers", F.lit(0)).cast("long").alias("returning_customers"),
        _zero("new_revenue"),
        _zero("returning_revenue"),
    )


def loyalty_program_mismatch(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sales whose program at the time of sale differs from the customer's current program."""
    per = fact.groupBy("CustomerID", F.col("LoyalityProgramID").alias("SaleProgramID")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("TotalAmount").alias("_r")
    )
    current = dim_customer.select("CustomerID", F.col("LoyalityProgramID").alias("CurrentProgramID"))
    return (
        per.join(current, "CustomerID", "left")
        .where(~F.col("SaleProgramID").eqNullSafe(F.col("CurrentProgramID")))
        .groupBy("SaleProgramID", "CurrentProgramID")
        .agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.count_distinct("CustomerID").alias("customers"),
            revenue("_r").alias("revenue"),
        )
    )


def kpi_manager_performance(staged: DataFrame) -> DataFrame:
    """Each store manager's sales while they ran a store, by the manager's name on the sale itself.

    Case and surrounding white space of names don't count; sales that name nobody are under ''.
    """
    rows = fact_filter(staged).withColumn("manager", F.lower(unicode_trim(F.col("StoreManagerName"))))
    return rows.groupBy("StoreID", "manager").agg(
        F.min("OrderDate").alias("first_sale"),
        F.max("OrderDate").alias("last_sale"),
        F.count_distinct("OrderDate").alias("selling_days"),
        revenue().alias("revenue"),
        orders().alias("orders"),
    ).withColumn("revenue_per_day", ratio(F.col("revenue"), F.col("selling_days")))


def kpi_like_for_like(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each calendar month's revenue of stores that also sold in the same month a year earlier, against that month; others apart."""
    per_store = fact.groupBy("StoreID", "Year", F.month("OrderDate").alias("Month")).agg(revenue().alias("_r"))
    year_before = per_store.select("StoreID", (F.col("Year") + 1).alias("Year"), "Month", F.col("_r").alias("_before"))
    comparable = F.col("_before").isNotNull()
    sales = per_store.join(year_before, ["StoreID", "Year", "Month"], "left").groupBy("Year", "Month").agg(
        F.count_if(comparable).alias("comparable_stores"),
        F.sum(F.when(comparable, F.col("_r"))).alias("comparable_revenue"),
        F.sum("_before").alias("comparable_prev_revenue"),
        F.sum(F.when(~comparable, F.col("_r"))).alias("other_revenue"),
    )
    return calendar_months(dim_date).join(sales, ["Year", "Month"], "left").select(
        "Year", "Month", F.coalesce("comparable_stores", F.lit(0)).cast("long").alias("comparable_stores"),
        _zero("comparable_revenue"), _zero("comparable_prev_revenue"),
        ratio(F.col("comparable_revenue") - F.col("comparable_prev_revenue"), F.col("comparable_prev_revenue")).alias("like_for_like_pct"),
        _zero("other_revenue"), "partial_month",
    )
