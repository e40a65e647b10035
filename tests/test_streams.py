"""Streams give the one-pass result whatever the order of files, re-deliveries, replays and restarts."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from vendorscope import jobs
from vendorscope.sources.tables import read_table
from vendorscope.streaming import batches, ingest, matching, merge, totals


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def deliver(df, folder, n):
    """One more file in ``folder``, newer than the ones before."""
    df.coalesce(1).write.parquet(f"{folder}-{n}")
    part = next(f for f in os.listdir(f"{folder}-{n}") if f.startswith("part-"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(f"{folder}-{n}/{part}", f"{folder}/{n}.parquet")


@pytest.mark.parametrize("name", ["retail_sales", "purchases"])
def test_newer_lines_first_then_older_then_all_again(spark, small_dir, scratch, name):
    table = read_table(spark, small_dir, name)
    day = F.col(ingest.TIME_COLUMNS[name])
    middle = table.select(F.percentile_approx(day.cast("timestamp").cast("double"), 0.5)).first()[0]
    newer = day.cast("timestamp").cast("double") > middle
    source, work = f"{scratch}/in", f"{scratch}/work"
    deliver(table.where(newer), source, 1)
    ingest.run_ingest(spark, name, source, work)
    deliver(table.where(~newer), source, 2)
    deliver(table, source, 3)
    got = ingest.run_ingest(spark, name, source, work, files_per_batch=1)  # goes on from the checkpoint
    want = table.distinct().where(ingest.quarantine_reason(name).isNull())
    assert rows(got) == rows(want)
    bad = ingest.stored_lines(spark, name, f"{work}/lines", "quarantined")
    assert bad.count() == table.distinct().count() - want.count() and bad.where("reason IS NULL").count() == 0


def test_a_replayed_batch_replaces_itself(spark, scratch):
    for _ in range(2):
        batches.write_batch(spark.range(5), f"{scratch}/out", 0)
        batches.write_batch(spark.range(3), f"{scratch}/out", 1)
    assert batches.read_batches(spark, f"{scratch}/out", spark.range(1).schema).count() == 8


def test_merged_summary_counts_delivered_lines_once(spark, small_dir, scratch):
    root = f"{scratch}/merge"
    for name in ("purchases", "retail_sales"):
        table = read_table(spark, small_dir, name)
        for n, part in enumerate((table.where("Store > 40"), table.where("Store <= 40"), table)):
            deliver(part, f"{scratch}/{name}", n)
        merge.merge_lines(spark, root, name, f"{scratch}/{name}", files_per_batch=1)
    tables = [read_table(spark, small_dir, t) for t in ("purchase_prices", "vendor_invoice")]
    assert rows(merge.publish_summary(spark, root, *tables)) == rows(jobs.summary_rows(spark, small_dir))


def test_days_close_once_and_totals_do_not_depend_on_order(spark, small_dir, scratch):
    table = read_table(spark, small_dir, "retail_sales")
    for n, months in enumerate(((7, 12), (1, 6), (1, 12))):
        deliver(table.where(F.month("LoadedAt").between(*months)), f"{scratch}/in", n)
    got = totals.run_daily_vendor_sales(spark, f"{scratch}/in", f"{scratch}/work", files_per_batch=1)
    on_time = table.distinct().where("LoadedAt <= SalesDate + INTERVAL 8 DAY")
    want = on_time.groupBy("VendorNo", F.to_date("SalesDate").alias("day")).agg(
        F.count("*").alias("n_lines"), F.sum("SalesQuantity").alias("SalesQuantity"),
        F.sum("SalesDollars").cast("decimal(25,2)").alias("SalesDollars"))
    assert rows(got) == rows(want)
    closed = spark.read.parquet(f"{scratch}/work/closed")
    assert closed.count() > 0 and closed.groupBy("VendorNo", "day", "batch_id").count().where("count > 1").count() == 0


def test_a_replaced_file_gives_fresh_totals(spark, small_dir, scratch):
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    whole = read_table(spark, small_dir, "vendor_invoice")
    for n, part in enumerate((whole.limit(100), whole)):
        deliver(part, f"{scratch}/new", n)
        shutil.copy(f"{scratch}/new/{n}.parquet", f"{folder}/vendor_invoice.parquet")
        got = jobs.stream_freight_totals(spark, folder)
        assert got.agg(F.sum("n_invoices")).first()[0] == part.count()
    assert rows(got.drop("n_invoices")) == rows(jobs.freight_summary(spark, small_dir).withColumn(
        "FreightCost", F.col("FreightCost").cast("decimal(25,2)")))


def test_orders_match_their_invoices_whichever_stream_runs_ahead(spark, small_dir, scratch):
    lines, bills = (read_table(spark, small_dir, t) for t in ("purchases", "vendor_invoice"))
    sources = [(f"{scratch}/lines", None), (f"{scratch}/bills", None)]
    quarter = lambda column, n: F.least(F.quarter(column) + 4 * (F.year(column) - 2024), F.lit(4)) == n
    closed = []
    for n, (line_quarters, bill_quarters) in enumerate((((1, 2, 3), (1,)), ((), (2,)), ((4,), (3,)), ((), (4,)))):
        for q in line_quarters:
            deliver(lines.where(quarter("PODate", q)), sources[0][0], 10 * n + q)
        for q in bill_quarters:
            deliver(bills.where(quarter("InvoiceDate", q)), sources[1][0], 10 * n + q)
        got = matching.run_invoice_matching(spark, *sources, f"{scratch}/work", files_per_batch=1)  # resumes each time
        closed.append(matching.closed_orders(spark, f"{scratch}/work").count())
    assert rows(got) == rows(matching.match_orders(lines, bills))
    assert 0 < closed[0] <= closed[1] < closed[2] <= closed[3] < got.count()
    late = bills.distinct().where("InvoiceDate > PODate + INTERVAL 30 DAY")
    assert late.count() > 0 and rows(matching.late_invoices(spark, f"{scratch}/work")) == rows(late)


def test_merged_batches_carry_only_what_is_summed(spark, small_dir, scratch, monkeypatch):
    from vendorscope import jobs
    from vendorscope.streaming import merge
    carried, search = [], merge.unseen_lines

    def note(batch, *args):
        carried.extend(batch.columns)
        return search(batch, *args)

    monkeypatch.setattr(merge, "unseen_lines", note)
    merge.merge_lines(spark, scratch, "retail_sales", *jobs.stream_source(spark, small_dir, "retail_sales"))
    assert set(carried) == {"SalesLineId", "LoadedAt", "VendorNo", "Brand", "SalesQuantity", "SalesDollars", "SalesPrice", "ExciseTax"}
