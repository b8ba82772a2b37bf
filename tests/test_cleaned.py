import shutil

import pytest

from tillhouse import jobs
from tillhouse.operators import storage
from tillhouse.plans import cleaned, staging


@pytest.fixture
def folder(small, tmp_path):
    for table in ("landing_files", "retail_sales_raw"):
        shutil.copy(f"{small}/{table}.parquet", tmp_path)
    return str(tmp_path)


def test_all_reports_share_one_cleaning(spark, folder, monkeypatch):
    calls = []
    clean = staging.clean_lines
    monkeypatch.setattr(staging, "clean_lines", lambda rows: calls.append(1) or clean(rows))
    # Many splits, as of an extract far larger than the number of task slots.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        total = jobs.kpi_headline(spark, folder).first().total_revenue
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert jobs.dim_store(spark, folder).count() and jobs.check_foreign_keys(spark, folder).count() == 0
    rejects = jobs.sales_rejects(spark, folder)
    assert calls == [1]
    load = jobs.open_load(spark, folder)
    for stored, direct in ((load.staged, staging.stage_sales(load.rows)), (rejects, staging.sales_rejects(load.rows))):
        assert stored.dtypes == direct.dtypes
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, direct.collect()))

    # A changed extract is cleaned again, and reports follow it.
    more = spark.read.parquet(f"{folder}/retail_sales_raw.parquet")
    more.union(more).write.parquet(f"{folder}/twice")
    shutil.move(f"{folder}/retail_sales_raw.parquet", f"{folder}/old")
    shutil.move(f"{folder}/twice", f"{folder}/retail_sales_raw.parquet")
    assert jobs.kpi_headline(spark, folder).first().total_revenue == 2 * total and calls == [1, 1]


def test_a_stopped_cleaning_is_not_read(spark, folder, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    load = jobs.open_load(spark, folder)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(storage, "publish", stop)
        load.cleaned.count()
    assert jobs.open_load(spark, folder).cleaned.count() == load.rows.count()


def test_two_jobs_may_store_the_same_lines(spark, folder, monkeypatch):
    load = jobs.open_load(spark, folder)
    key, publish = cleaned.input_key(spark, load.extract_path, load.files), storage.publish

    def publish_late(session, root, tables):
        publish(session, root, tables)
        with monkeypatch.context() as patch:
            patch.setattr(storage, "_latest", lambda *_: (0, {}))  # what the slower job saw before the other one was done
            publish(session, root, tables)

    monkeypatch.setattr(storage, "publish", publish_late)
    assert cleaned.cleaned_lines(load.rows, key).count() == load.rows.count()
