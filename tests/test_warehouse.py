import pytest
from pyspark.sql import functions as F

from tillhouse.operators import storage
from tillhouse.plans import warehouse
from tillhouse.sources import extract, landing


def _contents(spark, root):
    tables = {}
    for name in warehouse.TABLES:
        rows = storage.read_table(spark, root, name).drop("SalesID")
        tables[name] = sorted(map(repr, rows.select(*sorted(rows.columns)).collect()))
    return tables


def test_incremental_load_is_all_or_nothing(spark, small, tmp_path, monkeypatch):
    listing, raw = extract.read_listing(spark, small), extract.read_raw(spark, small)
    # A file without lines, made up for the test.
    chosen = landing.with_pattern(listing).where("chosen").drop("pattern", "chosen")
    listing = listing.unionByName(chosen.limit(1).withColumn("file_name", F.lit("raw_offline_retail_sales_empty.csv")))
    names = sorted(r.file_name for r in chosen.collect())
    root, full = str(tmp_path / "grown"), str(tmp_path / "full")
    warehouse.build_warehouse(spark, listing.where(F.col("file_name") == names[0]), raw, root)
    before = storage.published_tables(spark, root)

    def stop(*_):
        raise RuntimeError("stopped")

    # Stopped when everything but the publication is written.
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(storage, "publish", stop)
        warehouse.load_new_files(spark, listing, raw, root)
    assert storage.published_tables(spark, root) == before

    loaded = {r.file_name: r.staged_rows for r in warehouse.load_new_files(spark, listing, raw, root).collect()}
    assert set(loaded) == {*names[1:], "raw_offline_retail_sales_empty.csv"} and loaded["raw_offline_retail_sales_empty.csv"] == 0
    assert warehouse.load_new_files(spark, listing, raw, root).count() == 0
    warehouse.build_warehouse(spark, listing, raw, full)
    grown, whole = _contents(spark, root), _contents(spark, full)
    grown.pop("loaded_files"), whole.pop("loaded_files")
    assert grown == whole
    ids = [r.SalesID for r in storage.read_table(spark, root, "fact_sales").select("SalesID").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
