"""The CSV reader loads typed rows exactly, including awkward text, NULLs and repeats."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from vendorscope.sources.csv import ingest_csv, read_csv
from vendorscope.sources.schemas import PURCHASES


def _row(line_id, description, vendor_name, price, quantity, po_date):
    return (line_id, "1_HARDERSFIELD_58", 1, 58, description, "750mL", 105, vendor_name, 8124,
            po_date, po_date, po_date, po_date, price, quantity,
            None if price is None or quantity is None else price * quantity, 1)


# Made-up purchase lines for the test: text with commas, quotes, line breaks,
# non-ASCII letters, edge spaces and empty strings, plus NULLs and a repeated row.
ROWS = [
    _row(1, "Gin, London Dry", "ALTAMAR BRANDS LLC", Decimal("12.50"), 3, dt.datetime(2024, 1, 2)),
    _row(2, 'The "Reserve" Añejo', " LEADING SPACE CO ", Decimal("0.01"), 1, dt.datetime(2024, 2, 29, 13, 5, 7)),
    _row(3, "two\nlines", "", Decimal("99999999.99"), 0, dt.datetime(2024, 12, 31, 23, 59, 59)),
    _row(4, None, None, None, None, None),
    _row(4, None, None, None, None, None),
    _row(5, "Crème de cassis — 1€", "ÉTOILE SPIRITS", Decimal("7.00"), 12, dt.datetime(2024, 6, 1)),
]


def _write_csv(spark, df, path):
    (df.write.option("header", True).option("nullValue", "").option("emptyValue", '""')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(path))


def _expected():
    return sorted(ROWS, key=repr)


def _tuples(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_read_csv_round_trip(spark, scratch):
    source = spark.createDataFrame(ROWS, PURCHASES)
    _write_csv(spark, source.repartition(3), f"{scratch}/csv")
    loaded = read_csv(spark, f"{scratch}/csv", line_breaks=True)
    assert loaded.schema == source.schema
    assert _tuples(loaded) == _expected()


def test_ingest_csv_publishes_typed_table(spark, scratch):
    source = spark.createDataFrame(ROWS, PURCHASES)
    _write_csv(spark, source, f"{scratch}/csv")
    stored = ingest_csv(spark, f"{scratch}/csv", f"{scratch}/store", line_breaks=True)
    assert stored.schema == source.schema
    assert _tuples(stored) == _expected()


def test_read_csv_rejects_malformed_value(spark, scratch):
    path = f"{scratch}/bad"
    header = ",".join(f.name for f in PURCHASES.fields)
    # Made-up line for the test: the quantity field holds text.
    line = "1,X,1,1,d,750mL,1,V,1,,,,,1.00,many,1.00,1"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as fh:
        fh.write(header + "\n" + line + "\n")
    with pytest.raises(Exception):
        read_csv(spark, path).collect()
