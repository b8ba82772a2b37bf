from pyspark.sql import functions as F

from tillhouse.operators import storage


def _rows_read(df):
    """Rows in the parts of files that a filtered read does not skip."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_reads_by_date_store_customer_or_product_skip_row_groups(spark, tmp_path):
    n, key = 60_000, F.col("id")

    def name(prefix, values):
        return F.concat(F.lit(prefix), F.pmod(F.xxhash64(key, F.lit(prefix)), F.lit(values)).cast("string"))

    day = F.date_add(F.lit("2023-01-01").cast("date"), F.pmod(F.xxhash64(key), F.lit(730)).cast("int"))
    fact = spark.range(n).select(
        key.alias("SalesID"), F.date_format(day, "yyyyMMdd").cast("int").alias("DateKey"), F.year(day).alias("Year"),
        name("S", 40).alias("StoreID"), name("C", 2000).alias("CustomerID"), name("P", 300).alias("ProductID"),
    )
    small = {"parquet.block.size": str(16 << 10), "parquet.page.size": "2048", "parquet.block.size.row.check.min": "100"}
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for k, v in small.items():
        conf.set(k, v)
    try:
        storage.write_fact(fact, str(tmp_path / "fact"))
    finally:
        for k in small:
            conf.unset(k)
    stored = spark.read.parquet(str(tmp_path / "fact"))
    assert stored.count() == n and stored.agg(F.count_distinct("SalesID")).first()[0] == n
    for where in ("DateKey between 20240301 and 20240307", "StoreID = 'S7'", "CustomerID = 'C77'", "ProductID = 'P7'"):
        assert 0 < _rows_read(stored.where(where)) < 0.75 * n, where


def test_rows_are_sorted_by_stored_values(spark):
    fact = spark.createDataFrame([(20240101, 1, 2024, "S", "C", "P")], "DateKey int, SalesID long, Year int, StoreID string, CustomerID string, ProductID string")
    sort = storage._laid_out(fact, None)._jdf.queryExecution().optimizedPlan().toString().split("Sort [")[1].split("\n")[0]
    assert "DateKey" in sort and "xxhash64" not in sort


def test_many_fact_folders_are_read_in_one_scan(spark, tmp_path):
    parts = [f"builds/b/fact_sales/delivery={n}" for n in range(3)]
    for n, part in enumerate(parts):
        spark.range(2).selectExpr("id SalesID", f"2020 + id + {n} Year").write.partitionBy("Year").parquet(f"{tmp_path}/{part}")
    rows = storage.read_parts(spark, str(tmp_path), parts)
    assert sorted(map(tuple, rows.collect())) == [(0, 2020), (0, 2021), (0, 2022), (1, 2021), (1, 2022), (1, 2023)]
    assert "Union" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert {r[0] for r in rows.select(storage.part_of(F.col("_metadata.file_path"))).collect()} == set(parts)
