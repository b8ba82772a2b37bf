"""The same results stated as DuckDB SQL, used to cross-check the Spark plans.

Each statement runs over views named ``landing_files`` and
``retail_sales_raw``.  They share common table expressions: chosen files,
their lines, staged lines and fact lines, cleaned with the same rules as the
Spark functions (Unicode trim, symbol removal, accounting negatives, day-first
dates).  Statements compute results independently of the Spark code, so a
disagreement points at a bug in one of them.
"""

from __future__ import annotations

# Characters trimmed around values: those Python's str.isspace() accepts.
_WS = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"
_WS_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

NUMERIC = ["Quantity", "OrderAmount", "DiscountAmount", "ShippingCost", "TotalAmount", "UnitPrice", "PointsMultiplier", "AnnualFee"]
DATES = ["OrderDate", "StoreOpeningDate", "DOB"]
IDS = ["OrderID", "StoreID", "CustomerID", "ProductID", "LoyalityProgramID"]
COLUMNS = [
    "OrderDate", "OrderID", "StoreID", "CustomerID", "ProductID", "Quantity",
    "OrderAmount", "DiscountAmount", "ShippingCost", "TotalAmount",
    "StoreName", "StoreType", "StoreOpeningDate", "StoreAddress", "StoreCity",
    "StoreState", "StoreZipCode", "StoreCountry", "StoreRegion", "StoreManagerName",
    "FirstName", "LastName", "Gender", "DOB", "Email", "CustomerAddress", "CustomerCity",
    "CustomerState", "CustomerZipCode", "CustomerCountry", "LoyalityProgramID",
    "ProductName", "Category", "Brand", "UnitPrice",
    "ProgramName", "TierLevel", "PointsMultiplier", "AnnualFee", "SourceFile",
]
LIMITS = {
    "OrderID": 50, "StoreID": 50, "CustomerID": 50, "ProductID": 50, "LoyalityProgramID": 50,
    "StoreZipCode": 20, "CustomerZipCode": 20, "Gender": 20, "StoreRegion": 50, "TierLevel": 50,
    "StoreType": 100, "StoreCity": 100, "StoreState": 100, "StoreCountry": 100,
    "CustomerCity": 100, "CustomerState": 100, "CustomerCountry": 100,
    "FirstName": 100, "LastName": 100, "Category": 100, "Brand": 100,
    "StoreName": 255, "StoreAddress": 255, "StoreManagerName": 255, "Email": 255,
    "CustomerAddress": 255, "ProductName": 255, "ProgramName": 255, "SourceFile": 255,
}


def _num_text(c: str) -> str:
    t = f"trim(coalesce({c}, ''), {_WS})"
    t = f"replace(replace(replace({t}, ',', ''), '$', ''), '%', '')"
    return f"regexp_replace({t}, '^\\((.*)\\)$', '-\\1', 's')"


def _is_number(t: str) -> str:
    return f"regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _num_value(c: str) -> str:
    t = _num_text(c)
    if c == "Quantity":
        whole = f"try_cast(trunc(try_cast({t} AS DECIMAL(38,18))) AS BIGINT)"
        return f"CASE WHEN {whole} BETWEEN -2147483648 AND 2147483647 THEN CAST({whole} AS INTEGER) END"
    typ = "DECIMAL(9,2)" if c == "PointsMultiplier" else "DECIMAL(18,2)"
    return f"CASE WHEN {_is_number(t)} THEN try_cast({t} AS {typ}) END"


def _num_out(c: str) -> str:
    t = _num_text(c)
    if c == "Quantity":
        whole = f"try_cast(trunc(try_cast({t} AS DECIMAL(38,18))) AS BIGINT)"
        return f"coalesce({_is_number(t)} AND ({whole} IS NULL OR {whole} NOT BETWEEN -2147483648 AND 2147483647), false)"
    typ = "DECIMAL(9,2)" if c == "PointsMultiplier" else "DECIMAL(18,2)"
    return f"coalesce({_is_number(t)} AND try_cast({t} AS {typ}) IS NULL, false)"


def _date_value(c: str) -> str:
    t = f"regexp_replace(trim(coalesce({c}, ''), {_WS}), '{_WS_CLASS}.*$', '', 's')"
    p = f"string_split_regex({t}, '[-/.]')"
    dmy = " OR ".join(f"regexp_full_match({t}, '[0-9]{{1,2}}{s}[0-9]{{1,2}}{s}[0-9]{{4}}')" for s in ("-", "/", "\\."))
    ymd = f"regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')"
    y = f"CASE WHEN {dmy} THEN {p}[3] WHEN {ymd} THEN {p}[1] END"
    m = f"CASE WHEN {dmy} OR {ymd} THEN {p}[2] END"
    d = f"CASE WHEN {dmy} THEN {p}[1] WHEN {ymd} THEN {p}[3] END"
    iso = f"({y}) || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0')"
    return f"CASE WHEN ({y}) <> '0000' THEN CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) END"


def _staged_text(c: str) -> str:
    return f"rtrim(coalesce({c}, ''), ' ')" if c in IDS else f"coalesce({c}, '')"


def _load_ok() -> str:
    ragged = " OR ".join(f"{c} IS NULL" for c in COLUMNS)
    long_ = " OR ".join(f"length({_staged_text(c)}) > {n}" for c, n in LIMITS.items())
    out = " OR ".join(_num_out(c) for c in NUMERIC)
    return f"NOT ({ragged}) AND NOT ({long_}) AND NOT ({out})"


def _staged_select() -> str:
    cols = []
    for c in COLUMNS:
        if c in NUMERIC:
            cols.append(f"{_num_value(c)} AS {c}")
        elif c in DATES:
            cols.append(f"{_date_value(c)} AS {c}")
        else:
            cols.append(f"{_staged_text(c)} AS {c}")
    return ", ".join(cols)


_CHOSEN = """
cand AS (
  SELECT file_name,
    CASE WHEN prefix(file_name, 'raw_offline_retail_sales_') AND suffix(file_name, '.csv') THEN 'primary'
         WHEN prefix(file_name, 'sales_') AND suffix(file_name, '.csv') THEN 'fallback' END AS pattern
  FROM landing_files WHERE folder = 'landing/retail'),
chosen AS (
  SELECT file_name, pattern FROM cand
  WHERE pattern = 'primary' OR (pattern = 'fallback' AND NOT EXISTS (SELECT 1 FROM cand WHERE pattern = 'primary'))),
src AS (SELECT * FROM retail_sales_raw WHERE SourceFile IN (SELECT file_name FROM chosen))"""

STAGED_CTE = f"""WITH {_CHOSEN},
staged AS (SELECT {_staged_select()} FROM src WHERE {_load_ok()})"""

MODEL_CTE = STAGED_CTE + """,
fact AS (
  SELECT CAST(year(OrderDate) * 10000 + month(OrderDate) * 100 + day(OrderDate) AS INTEGER) AS DateKey,
         StoreID, CustomerID, ProductID, nullif(LoyalityProgramID, '') AS LoyalityProgramID,
         Quantity, OrderAmount, DiscountAmount, ShippingCost, TotalAmount, SourceFile, OrderID,
         CAST(year(OrderDate) AS INTEGER) AS Year, OrderDate
  FROM staged
  WHERE OrderDate IS NOT NULL AND StoreID <> '' AND CustomerID <> '' AND ProductID <> ''),
days AS (
  SELECT CAST(d AS DATE) AS FullDate
  FROM (SELECT min(OrderDate) AS lo, max(OrderDate) AS hi FROM staged) b,
       range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
dim_date AS (
  SELECT CAST(year(FullDate) * 10000 + month(FullDate) * 100 + day(FullDate) AS INTEGER) AS DateKey, FullDate,
         CAST(year(FullDate) AS INTEGER) AS Year, CAST(month(FullDate) AS INTEGER) AS Month,
         monthname(FullDate) AS MonthName, CAST(day(FullDate) AS INTEGER) AS Day,
         CAST(dayofweek(FullDate) + 1 AS INTEGER) AS DayOfWeek, dayname(FullDate) AS DayName,
         CAST(quarter(FullDate) AS INTEGER) AS Quarter, dayofweek(FullDate) IN (0, 6) AS IsWeekend
  FROM days),
dim_store AS (
  SELECT StoreID, StoreName, StoreType, StoreOpeningDate, StoreAddress, StoreCity, StoreState, StoreZipCode, StoreCountry, StoreRegion, StoreManagerName FROM (
    SELECT StoreID, StoreName, StoreType, StoreOpeningDate, StoreAddress, StoreCity, StoreState, StoreZipCode, StoreCountry, StoreRegion, StoreManagerName, row_number() OVER (PARTITION BY StoreID
      ORDER BY OrderDate DESC NULLS LAST, OrderID DESC, StoreName DESC NULLS LAST, StoreType DESC NULLS LAST, StoreOpeningDate DESC NULLS LAST, StoreAddress DESC NULLS LAST, StoreCity DESC NULLS LAST, StoreState DESC NULLS LAST, StoreZipCode DESC NULLS LAST, StoreCountry DESC NULLS LAST, StoreRegion DESC NULLS LAST, StoreManagerName DESC NULLS LAST) AS rn
    FROM staged WHERE StoreID <> '') WHERE rn = 1),
dim_product AS (
  SELECT ProductID, ProductName, Category, Brand, UnitPrice FROM (
    SELECT ProductID, ProductName, Category, Brand, UnitPrice, row_number() OVER (PARTITION BY ProductID
      ORDER BY OrderDate DESC NULLS LAST, OrderID DESC, ProductName DESC NULLS LAST, Category DESC NULLS LAST, Brand DESC NULLS LAST, UnitPrice DESC NULLS LAST) AS rn
    FROM staged WHERE ProductID <> '') WHERE rn = 1),
dim_customer AS (
  SELECT CustomerID, FirstName, LastName, Gender, DOB, Email, CustomerAddress, CustomerCity, CustomerState, CustomerZipCode, CustomerCountry, LoyalityProgramID FROM (
    SELECT CustomerID, FirstName, LastName, Gender, DOB, Email, CustomerAddress, CustomerCity, CustomerState, CustomerZipCode, CustomerCountry, LoyalityProgramID, row_number() OVER (PARTITION BY CustomerID
      ORDER BY OrderDate DESC NULLS LAST, OrderID DESC, FirstName DESC NULLS LAST, LastName DESC NULLS LAST, Gender DESC NULLS LAST, DOB DESC NULLS LAST, Email DESC NULLS LAST, CustomerAddress DESC NULLS LAST, CustomerCity DESC NULLS LAST, CustomerState DESC NULLS LAST, CustomerZipCode DESC NULLS LAST, CustomerCountry DESC NULLS LAST, LoyalityProgramID DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (nullif(LoyalityProgramID, '') AS LoyalityProgramID) FROM staged) WHERE CustomerID <> '') WHERE rn = 1),
dim_loyalty_program AS (
  SELECT DISTINCT LoyalityProgramID, ProgramName, TierLevel, PointsMultiplier, AnnualFee
  FROM staged WHERE LoyalityProgramID <> '')"""

REVENUE = "CAST(coalesce(sum(TotalAmount), 0) AS DECIMAL(28,2))"

SELECT_EXTRACT_FILES_SQL = f"WITH {_CHOSEN} SELECT file_name, pattern FROM chosen"

MISSING_COLUMNS_SQL = f"""WITH {_CHOSEN},
expected(c) AS (VALUES {", ".join(f"('{c}')" for c in COLUMNS[:-1])}),
hdr AS (
  SELECT file_name, list_transform(string_split(header_line, ','),
           lambda x: replace(trim(x, {_WS}), chr(65279), '')) AS names
  FROM landing_files WHERE folder = 'landing/retail' AND suffix(file_name, '.csv'))
SELECT h.file_name, e.c AS missing_column, h.file_name IN (SELECT file_name FROM chosen) AS chosen
FROM hdr h, expected e WHERE NOT list_contains(h.names, e.c)"""

STAGE_SALES_SQL = STAGED_CTE + " SELECT * FROM staged"

ORDER_DATE_BOUNDS_SQL = STAGED_CTE + """ SELECT min(OrderDate) AS first_date, max(OrderDate) AS last_date,
  count(OrderDate) AS dated_rows, count(*) FILTER (WHERE OrderDate IS NULL) AS undated_rows FROM staged"""

DIM_DATE_SQL = MODEL_CTE + " SELECT * FROM dim_date"
DIM_STORE_SQL = MODEL_CTE + " SELECT * FROM dim_store"
DIM_PRODUCT_SQL = MODEL_CTE + " SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = MODEL_CTE + " SELECT * FROM dim_customer"
DIM_LOYALTY_PROGRAM_SQL = MODEL_CTE + " SELECT * FROM dim_loyalty_program"

VALIDATION_METRICS_SQL = MODEL_CTE + """
SELECT 'stg_count' AS metric, (SELECT count(*) FROM staged) AS value
UNION ALL SELECT 'fact_count', (SELECT count(*) FROM fact)
UNION ALL SELECT 'distinct_customers', (SELECT count(DISTINCT CustomerID) FROM staged)
UNION ALL SELECT 'distinct_products', (SELECT count(DISTINCT ProductID) FROM staged)"""

KPI_HEADLINE_SQL = MODEL_CTE + f"""
SELECT {REVENUE} AS total_revenue, count(DISTINCT OrderID) AS total_orders, count(*) AS total_lines,
       CAST(sum(Quantity) AS BIGINT) AS total_units,
       CAST({REVENUE} AS DOUBLE) / nullif(count(DISTINCT OrderID), 0) AS avg_order_value
FROM fact"""

KPI_STORE_REVENUE_SQL = MODEL_CTE + f"""
SELECT s.StoreID, d.StoreName, s.revenue, s.orders,
       CAST(rank() OVER (ORDER BY s.revenue DESC) AS INTEGER) AS revenue_rank
FROM (SELECT StoreID, {REVENUE} AS revenue, count(DISTINCT OrderID) AS orders FROM fact GROUP BY StoreID) s
LEFT JOIN dim_store d USING (StoreID)"""

KPI_CATEGORY_PROFIT_SQL = MODEL_CTE + """
SELECT Category,
  CAST(coalesce(sum(CASE WHEN OrderAmount IS NOT NULL AND DiscountAmount IS NOT NULL AND ShippingCost IS NOT NULL
                    THEN OrderAmount - DiscountAmount - ShippingCost END), 0) AS DECIMAL(28,2)) AS contribution,
  CAST(coalesce(sum(TotalAmount), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(rank() OVER (ORDER BY contribution DESC) AS INTEGER) AS contribution_rank
FROM fact LEFT JOIN dim_product USING (ProductID) GROUP BY Category"""

KPI_DISCOUNT_EFFECT_SQL = MODEL_CTE + f""",
banded AS (
  SELECT *, CASE
    WHEN DiscountAmount IS NULL OR OrderAmount IS NULL OR OrderAmount = 0
         OR (DiscountAmount <> 0 AND sign(DiscountAmount) <> sign(OrderAmount)) THEN 'unknown'
    WHEN DiscountAmount = 0 THEN 'none'
    WHEN abs(DiscountAmount) * 20 <= abs(OrderAmount) THEN 'up_to_5pct'
    WHEN abs(DiscountAmount) * 10 <= abs(OrderAmount) THEN 'up_to_10pct'
    ELSE 'above_10pct' END AS band FROM fact),
bands(band) AS (VALUES ('none'), ('up_to_5pct'), ('up_to_10pct'), ('above_10pct'), ('unknown'))
SELECT b.band, count(f.band) AS rows, CAST(coalesce(sum(f.Quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(f.TotalAmount), 0) AS DECIMAL(28,2)) AS revenue, avg(CAST(f.TotalAmount AS DOUBLE)) AS mean_sale
FROM bands b LEFT JOIN banded f USING (band) GROUP BY b.band"""

KPI_YEARLY_PERFORMANCE_SQL = MODEL_CTE + f"""
SELECT y.Year, coalesce(f.revenue, 0) AS revenue, coalesce(f.orders, 0) AS orders, y.calendar_days,
       CAST(rank() OVER (ORDER BY coalesce(f.revenue, 0) DESC) AS INTEGER) AS revenue_rank
FROM (SELECT Year, CAST(count(*) AS INTEGER) AS calendar_days FROM dim_date GROUP BY Year) y
LEFT JOIN (SELECT Year, {REVENUE} AS revenue, count(DISTINCT OrderID) AS orders FROM fact GROUP BY Year) f USING (Year)"""

KPI_WEEKDAY_WEEKEND_SQL = MODEL_CTE + f"""
SELECT w.IsWeekend, CAST(coalesce(f.revenue, 0) AS DECIMAL(28,2)) AS revenue, coalesce(f.orders, 0) AS orders,
       CAST(coalesce(d.calendar_days, 0) AS INTEGER) AS calendar_days,
       CAST(coalesce(f.revenue, 0) AS DOUBLE) / nullif(d.calendar_days, 0) AS revenue_per_day
FROM (VALUES (false), (true)) w(IsWeekend)
LEFT JOIN (SELECT IsWeekend, count(*) AS calendar_days FROM dim_date GROUP BY IsWeekend) d USING (IsWeekend)
LEFT JOIN (SELECT dayofweek(OrderDate) IN (0, 6) AS IsWeekend, {REVENUE} AS revenue,
                  count(DISTINCT OrderID) AS orders FROM fact GROUP BY 1) f USING (IsWeekend)"""

KPI_REGION_PERFORMANCE_SQL = MODEL_CTE + f"""
SELECT StoreRegion, {REVENUE} AS revenue, count(DISTINCT OrderID) AS orders, count(DISTINCT StoreID) AS stores,
       CAST({REVENUE} AS DOUBLE) / count(DISTINCT StoreID) AS revenue_per_store
FROM fact LEFT JOIN (SELECT StoreID, StoreRegion FROM dim_store) USING (StoreID) GROUP BY StoreRegion"""

KPI_LOYALTY_TIER_REVENUE_SQL = MODEL_CTE + f""",
tiered AS (
  SELECT f.*, CASE WHEN f.LoyalityProgramID IS NULL THEN 'None' ELSE l.TierLevel END AS TierLevel
  FROM fact f LEFT JOIN dim_loyalty_program l USING (LoyalityProgramID))
SELECT TierLevel, {REVENUE} AS revenue, count(DISTINCT OrderID) AS orders, count(DISTINCT CustomerID) AS customers,
       CAST({REVENUE} AS DOUBLE) / nullif(sum(CAST({REVENUE} AS DOUBLE)) OVER (), 0) AS revenue_share
FROM tiered GROUP BY TierLevel"""

KPI_CUSTOMER_SUMMARY_SQL = MODEL_CTE + f"""
SELECT CustomerID, count(DISTINCT OrderID) AS orders, count(*) AS lines, {REVENUE} AS revenue,
       min(OrderDate) AS first_purchase, max(OrderDate) AS last_purchase,
       CAST({REVENUE} AS DOUBLE) / count(DISTINCT OrderID) AS avg_order_value
FROM fact GROUP BY CustomerID"""

KPI_MOM_SQL = MODEL_CTE + f""",
months AS (SELECT Year, Month, count(*) < day(last_day(min(FullDate))) AS partial_month FROM dim_date GROUP BY Year, Month),
sales AS (SELECT Year, CAST(month(OrderDate) AS INTEGER) AS Month, {REVENUE} AS revenue FROM fact GROUP BY 1, 2),
joined AS (SELECT m.Year, m.Month, CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS revenue, m.partial_month
           FROM months m LEFT JOIN sales s USING (Year, Month))
SELECT Year, Month, revenue, lag(revenue) OVER w AS prev_revenue,
       CAST(revenue - lag(revenue) OVER w AS DECIMAL(28,2)) AS mom_change,
       CAST(revenue - lag(revenue) OVER w AS DOUBLE) / nullif(CAST(lag(revenue) OVER w AS DOUBLE), 0) AS mom_pct,
       partial_month
FROM joined WINDOW w AS (ORDER BY Year, Month)"""

KPI_YOY_SQL = MODEL_CTE + f""",
years AS (SELECT Year, count(*) AS days FROM dim_date GROUP BY Year),
sales AS (SELECT Year, {REVENUE} AS revenue FROM fact GROUP BY Year),
joined AS (SELECT y.Year, CAST(coalesce(s.revenue, 0) AS DECIMAL(28,2)) AS revenue,
                  y.days < (make_date(y.Year + 1, 1, 1) - make_date(y.Year, 1, 1)) AS partial_year
           FROM years y LEFT JOIN sales s USING (Year))
SELECT Year, revenue, lag(revenue) OVER w AS prev_revenue,
       CAST(revenue - lag(revenue) OVER w AS DECIMAL(28,2)) AS yoy_change,
       CAST(revenue - lag(revenue) OVER w AS DOUBLE) / nullif(CAST(lag(revenue) OVER w AS DOUBLE), 0) AS yoy_pct,
       partial_year
FROM joined WINDOW w AS (ORDER BY Year)"""

KPI_SHIPPING_IMPACT_SQL = MODEL_CTE + """
SELECT Category, CAST(sum(OrderAmount - DiscountAmount) AS DECIMAL(28,2)) AS net_sales,
       CAST(sum(ShippingCost) AS DECIMAL(28,2)) AS shipping,
       CAST(sum(OrderAmount - DiscountAmount) - sum(ShippingCost) AS DECIMAL(28,2)) AS margin_after_shipping,
       CAST(sum(ShippingCost) AS DOUBLE) / nullif(CAST(sum(OrderAmount - DiscountAmount) AS DOUBLE), 0) AS shipping_share,
       count(*) AS rows
FROM fact LEFT JOIN dim_product USING (ProductID)
WHERE OrderAmount IS NOT NULL AND DiscountAmount IS NOT NULL AND ShippingCost IS NOT NULL
GROUP BY Category"""


RECOMMEND_PRODUCTS_SQL = MODEL_CTE + """,
sold AS (SELECT * FROM fact WHERE Quantity > 0),
baskets AS (SELECT DISTINCT OrderID, ProductID FROM sold WHERE OrderID <> ''),
sizes AS (SELECT ProductID, count(*) AS orders FROM baskets GROUP BY ProductID),
together AS (SELECT a.ProductID AS has, b.ProductID AS other, count(*) AS n
             FROM baskets a JOIN baskets b ON a.OrderID = b.OrderID AND a.ProductID <> b.ProductID GROUP BY ALL),
alike AS (SELECT has, other, t.n / sqrt(CAST(a.orders AS DOUBLE) * b.orders) AS s
            FROM together t JOIN sizes a ON a.ProductID = t.has JOIN sizes b ON b.ProductID = t.other),
bought AS (SELECT DISTINCT CustomerID, ProductID FROM sold),
scored AS (SELECT CustomerID, other AS ProductID, round(sum(s), 6) AS score
           FROM bought JOIN alike ON has = ProductID GROUP BY CustomerID, other),
offered AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY score DESC, ProductID) AS product_rank
            FROM scored ANTI JOIN bought USING (CustomerID, ProductID) WHERE score > 0)
SELECT CustomerID, CAST(product_rank AS INTEGER) AS product_rank, ProductID, score FROM offered WHERE product_rank <= 10"""

KPI_LOYALTY_SWITCH_EFFECT_SQL = MODEL_CTE + """,
switches AS (
  SELECT CustomerID, LoyalityProgramID, min(OrderDate) AS switched
  FROM fact JOIN (SELECT CustomerID, min(OrderDate) AS joined FROM fact GROUP BY CustomerID) USING (CustomerID)
  WHERE LoyalityProgramID IS NOT NULL GROUP BY CustomerID, LoyalityProgramID
  HAVING min(OrderDate) > min(joined)
     AND min(OrderDate) - 365 >= (SELECT min(FullDate) FROM dim_date) AND min(OrderDate) + 365 <= (SELECT max(FullDate) FROM dim_date)),
sales AS (
  SELECT s.*, OrderID, TotalAmount, OrderDate BETWEEN switched - 365 AND switched - 1 AS early,
         OrderDate BETWEEN switched + 1 AND switched + 365 AS late
  FROM switches s JOIN fact f ON f.CustomerID = s.CustomerID),
sums AS (
  SELECT LoyalityProgramID, count(DISTINCT CustomerID) AS customers,
         CAST(coalesce(sum(TotalAmount) FILTER (early), 0) AS DECIMAL(28,2)) AS revenue_before,
         CAST(coalesce(sum(TotalAmount) FILTER (late), 0) AS DECIMAL(28,2)) AS revenue_after,
         count(DISTINCT OrderID) FILTER (early) AS orders_before, count(DISTINCT OrderID) FILTER (late) AS orders_after
  FROM sales GROUP BY LoyalityProgramID)
SELECT LoyalityProgramID, TierLevel, customers, revenue_before, revenue_after, orders_before, orders_after,
       CAST(revenue_after - revenue_before AS DOUBLE) / nullif(CAST(revenue_before AS DOUBLE), 0) AS revenue_change
FROM sums LEFT JOIN dim_loyalty_program USING (LoyalityProgramID)"""


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for the queries SQL states exactly."""
    return {
        "select_extract_files": SELECT_EXTRACT_FILES_SQL,
        "missing_columns": MISSING_COLUMNS_SQL,
        "stage_sales": STAGE_SALES_SQL,
        "order_date_bounds": ORDER_DATE_BOUNDS_SQL,
        "dim_date": DIM_DATE_SQL,
        "dim_store": DIM_STORE_SQL,
        "dim_product": DIM_PRODUCT_SQL,
        "dim_customer": DIM_CUSTOMER_SQL,
        "dim_loyalty_program": DIM_LOYALTY_PROGRAM_SQL,
        "validation_metrics": VALIDATION_METRICS_SQL,
        "kpi_headline": KPI_HEADLINE_SQL,
        "kpi_store_revenue": KPI_STORE_REVENUE_SQL,
        "kpi_category_profit": KPI_CATEGORY_PROFIT_SQL,
        "kpi_discount_effect": KPI_DISCOUNT_EFFECT_SQL,
        "kpi_yearly_performance": KPI_YEARLY_PERFORMANCE_SQL,
        "kpi_weekday_weekend": KPI_WEEKDAY_WEEKEND_SQL,
        "kpi_region_performance": KPI_REGION_PERFORMANCE_SQL,
        "kpi_loyalty_tier_revenue": KPI_LOYALTY_TIER_REVENUE_SQL,
        "kpi_customer_summary": KPI_CUSTOMER_SUMMARY_SQL,
        "kpi_mom": KPI_MOM_SQL,
        "kpi_yoy": KPI_YOY_SQL,
        "kpi_shipping_impact": KPI_SHIPPING_IMPACT_SQL,
        "recommend_products": RECOMMEND_PRODUCTS_SQL,
        "kpi_loyalty_switch_effect": KPI_LOYALTY_SWITCH_EFFECT_SQL,
    }
