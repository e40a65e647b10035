"""Stored tables are replaced as a whole, also after a stop, and never pile up."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.test_streams import deliver, rows
from vendorscope import jobs
from vendorscope.plans import refresh
from vendorscope.sources import ingest, store
from vendorscope.sources.tables import RAW_TABLES, read_table


def copies(root):
    """Folders that hold a copy of some table below ``root``."""
    root = root.removeprefix("file:")
    return sorted(os.path.relpath(folder, root) for folder, _, files in os.walk(root) if "_SUCCESS" in files)


def test_a_run_replaces_the_last_one(spark, scratch):
    for n in (5, 3, 4):
        slot = store.free_slot(spark, scratch)
        store.write_table(spark.range(n), slot, "t")
        store.write_table(spark.range(2 * n), slot, "u")
        if n > 3:
            store.switch(spark, slot)
        else:  # stopped before the end: readers keep the former tables
            assert store.read_current(spark, scratch, "t").count() == 5
    assert [store.read_current(spark, scratch, t).count() for t in ("t", "u")] == [4, 8]
    assert copies(scratch) == ["a/t", "a/u", "b/t", "b/u"]


def test_nothing_stored_yet(spark, scratch):
    with pytest.raises(FileNotFoundError):
        store.read_current(spark, scratch, "t")


@pytest.fixture()
def changing_tables(spark, small_dir, scratch):
    """A folder of raw tables, and a function that replaces its purchases by those of some stores."""
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    for name in RAW_TABLES[1:]:
        shutil.copy(f"{small_dir}/{name}.parquet", folder)

    def replace(n, stores):
        deliver(read_table(spark, small_dir, "purchases").where(F.col("Store") <= stores), f"{scratch}/new", n)
        shutil.copy(f"{scratch}/new/{n}.parquet", f"{folder}/purchases.parquet")
        return folder

    return replace


@pytest.mark.parametrize("job,rebuilt", [(jobs.vendor_sales_summary, jobs.summary_rows), (jobs.vendor_kpis, jobs.kpi_rows)])
def test_new_raw_tables_replace_the_old_result(spark, changing_tables, job, rebuilt):
    before = None
    for n, stores in enumerate((10, 40, 80)):
        folder = changing_tables(n, stores)
        got = rows(job(spark, folder))
        assert got == rows(rebuilt(spark, folder)) != before
        before = got
    place = jobs.table_root(spark, job.__name__, folder)
    assert {c.split("/")[0] for c in copies(place)} == {"a", "b"}


def test_refresh_after_a_stop(spark, changing_tables, monkeypatch):
    folder = changing_tables(0, 40)
    place = jobs.table_root(spark, "kpis_refresh", folder)
    first = {r.table_name: r.n_rows for r in jobs.kpis_refresh(spark, folder).collect()}
    changing_tables(1, 80)
    with monkeypatch.context() as m:
        m.setattr(refresh, "profitable_rows", lambda df: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.kpis_refresh(spark, folder)
    assert {t: store.read_current(spark, place, t).count() for t in first} == first
    second = {r.table_name: r.n_rows for r in jobs.kpis_refresh(spark, folder).collect()}
    assert second["summary"] == jobs.summary_rows(spark, folder).count() > first["summary"]
    assert len(copies(place)) == 6


def test_loaded_tables_are_split_once(spark, changing_tables):
    for n, stores in enumerate((40, 80)):
        folder = changing_tables(n, stores)
        counts = {r.table_name: r for r in jobs.load_raw_tables(spark, folder).collect()}
    place = jobs.table_root(spark, "raw_tables", folder)
    whole = read_table(spark, folder, "purchases").distinct()
    bad = ingest.quarantine_reason("purchases")
    assert rows(ingest.loaded_table(spark, place, "purchases")) == rows(whole.where(bad.isNull()))
    assert rows(ingest.quarantined_rows(spark, place, "purchases")) == rows(whole.withColumn("reason", bad).where("reason IS NOT NULL"))
    assert counts["purchases"].rows_written + counts["purchases"].rows_quarantined == whole.count()
