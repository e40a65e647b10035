"""First-in, first-out costs against a walk through the deliveries, one unit at a time."""

import random
from decimal import Decimal as D

from vendorscope.plans.supply import fifo_inventory_valuation


def test_units_are_used_up_oldest_first(spark):
    rng = random.Random(5)  # invented lines; some days hold several deliveries
    bought = [(i, rng.randrange(6), rng.choice([None, "2024-01-02", "2024-01-02 10:00", "2024-01-05"]),
               rng.choice([None, -1, 2, 5]), rng.choice([None, D(0), D(3), D("4.5")])) for i in range(80)]
    sold = [(i, rng.randrange(2, 8), rng.choice([None, -2, 3, 6]), rng.choice([None, D(10)])) for i in range(20)]
    purchases = spark.createDataFrame(bought + bought[:9], "PurchaseLineId long, Brand long, d string, Quantity long, "
                                      "PurchasePrice decimal(10,2)").selectExpr("*", "CAST(d AS timestamp) AS ReceivingDate")
    sales = spark.createDataFrame(sold + sold[:3], "SalesLineId long, Brand long, SalesQuantity long, SalesDollars decimal(15,2)")
    want = {}
    for brand in {r[1] for r in bought} | {r[1] for r in sold}:
        units = [r[4] for r in sorted((r for r in bought if r[1] == brand and r[2] and r[4] is not None and (r[3] or 0) > 0),
                                      key=lambda r: (r[2], r[0])) for _ in range(r[3])]
        n = max(0, sum(r[2] or 0 for r in sold if r[1] == brand))
        dollars = sum(r[3] or 0 for r in sold if r[1] == brand)
        want[brand] = (brand, len(units), n, sum(units[:n]), max(0, len(units) - n), sum(units[n:]), max(0, n - len(units)),
                       dollars, dollars - sum(units[:n]) if n <= len(units) else None)
    assert {r.Brand: tuple(r) for r in fifo_inventory_valuation(purchases, sales).collect()} == want
