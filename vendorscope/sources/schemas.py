"""Declared column types of the four raw tables.

The files store timestamps as wall-clock values without a zone, which Spark
reads as ``timestamp_ntz``; a file holding zoned timestamps is accepted too
(see ``types_match``).  Extra columns in a file are allowed and pass through.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(15, 2)
_PRICE = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PURCHASES = _schema(
    ("PurchaseLineId", T.LongType()),
    ("InventoryId", T.StringType()),
    ("Store", T.LongType()),
    ("Brand", T.LongType()),
    ("Description", T.StringType()),
    ("Size", T.StringType()),
    ("VendorNumber", T.LongType()),
    ("VendorName", T.StringType()),
    ("PONumber", T.LongType()),
    ("PODate", _TS),
    ("ReceivingDate", _TS),
    ("InvoiceDate", _TS),
    ("PayDate", _TS),
    ("PurchasePrice", _PRICE),
    ("Quantity", T.LongType()),
    ("Dollars", _MONEY),
    ("Classification", T.IntegerType()),
)

PURCHASE_PRICES = _schema(
    ("Brand", T.LongType()),
    ("Description", T.StringType()),
    ("Price", _PRICE),
    ("Size", T.StringType()),
    ("Volume", T.StringType()),
    ("Classification", T.IntegerType()),
    ("PurchasePrice", _PRICE),
    ("VendorNumber", T.LongType()),
    ("VendorName", T.StringType()),
)

RETAIL_SALES = _schema(
    ("SalesLineId", T.LongType()),
    ("InventoryId", T.StringType()),
    ("Store", T.LongType()),
    ("Brand", T.LongType()),
    ("Description", T.StringType()),
    ("Size", T.StringType()),
    ("SalesQuantity", T.LongType()),
    ("SalesDollars", _MONEY),
    ("SalesPrice", _PRICE),
    ("SalesDate", _TS),
    ("Volume", T.StringType()),
    ("Classification", T.IntegerType()),
    ("ExciseTax", _MONEY),
    ("VendorNo", T.LongType()),
    ("VendorName", T.StringType()),
    ("LoadedAt", _TS),
)

VENDOR_INVOICE = _schema(
    ("PONumber", T.LongType()),
    ("VendorNumber", T.LongType()),
    ("VendorName", T.StringType()),
    ("InvoiceDate", _TS),
    ("PODate", _TS),
    ("PayDate", _TS),
    ("Quantity", T.LongType()),
    ("Dollars", _MONEY),
    ("Freight", _MONEY),
    ("Approval", T.StringType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "purchase_prices": PURCHASE_PRICES,
    "retail_sales": RETAIL_SALES,
    "vendor_invoice": VENDOR_INVOICE,
}

# Line-id column of the tables whose repeated deliveries must count once.
LINE_IDS: dict[str, str] = {
    "purchases": "PurchaseLineId",
    "retail_sales": "SalesLineId",
}


def types_match(declared: T.DataType, found: T.DataType) -> bool:
    """True when a file column of type ``found`` satisfies ``declared``."""
    timestamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(declared, timestamps) and isinstance(found, timestamps):
        return True
    return declared == found


def schema_problems(declared: T.StructType, found: T.StructType) -> list[str]:
    """Describe every declared column that is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not types_match(field.dataType, have[field.name]):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return problems


_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(), "date": T.DateType(),
          "timestamp_ntz": T.TimestampNTZType(), "decimal(10,2)": T.DecimalType(10, 2),
          "decimal(20,2)": T.DecimalType(20, 2), "decimal(25,2)": T.DecimalType(25, 2),
          "decimal(26,2)": T.DecimalType(26, 2)}


def columns(**types: str) -> T.StructType:
    """A schema from column names and type names; needs no running session, unlike ``StructType.fromDDL``."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in types.items()])
