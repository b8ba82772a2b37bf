from tillhouse import schema
from tillhouse.operators import storage
from tillhouse.plans import regions, warehouse
from tillhouse.sources import extract


def test_a_region_joins_the_warehouse(spark, small, tmp_path):
    listing, raw, root = extract.read_listing(spark, small), extract.read_raw(spark, small), str(tmp_path / "warehouse")
    warehouse.build_warehouse(spark, listing, raw, root)
    programs = sorted(map(repr, storage.read_table(spark, root, "dim_loyalty_program").collect()))
    ids = {r.SalesID for r in storage.read_table(spark, root, "fact_sales").collect()}
    name = storage.read_table(spark, root, "loaded_files").first().file_name
    assert name.startswith("raw_offline_retail_sales_")
    # Made up: a later sale of a known store by a new customer, under a known program described in another way and a new one.
    sale = {"OrderDate": "31-12-2025", "OrderID": "ORD-N1", "StoreID": "STR1", "CustomerID": "C-NORTH", "ProductID": "SKU1", "TotalAmount": "5",
            "StoreName": "Moved", "LoyalityProgramID": "LP01", "TierLevel": "Other"}
    lines = [sale, sale | {"OrderID": "ORD-N2", "LoyalityProgramID": "LP-N", "TierLevel": "New"}]
    text = "\n".join(",".join(x) for x in [schema.SALE_COLUMNS, *[[s.get(c, "") for c in schema.SALE_COLUMNS] for s in lines]])
    (tmp_path / "region").mkdir()
    (tmp_path / "region" / name).write_text(text)

    changes = {r.table_name: r[1:] for r in regions.load_region(spark, str(tmp_path / "region"), root).collect()}
    assert all(after - before == {"stage_sales": 2, "fact_sales": 2, "dim_loyalty_program": 1, "dim_customer": 1, "sales_rejects": 0}[t]
               for t, (before, after, _) in changes.items() if t not in ("dim_date", "dim_store", "dim_product"))
    assert changes["dim_store"][2] == changes["dim_product"][2] == 1 and changes["dim_loyalty_program"][2] == 0
    stores = storage.read_table(spark, root, "dim_store")
    assert stores.where("StoreID = 'STR1'").first().StoreName == "Moved"
    assert set(programs) < set(map(repr, storage.read_table(spark, root, "dim_loyalty_program").collect()))
    top = max(ids)
    assert {r.SalesID for r in storage.read_table(spark, root, "fact_sales").collect()} == ids | {top + 1, top + 2}
