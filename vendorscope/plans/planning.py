"""Planning purchases: demand to expect, products ordered together, and which vendors could supply everything."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from heapq import heapify, heappop, heappush
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vendorscope.operators.dedup import drop_repeated_lines
from vendorscope.operators.materialize import materialize

#: Vendors that one pass of ``fewest_vendors`` looks at, at most.
MOST_VENDORS = 2000


def demand_forecast(sales: DataFrame, weight: float = 0.25, judged_months: int = 3) -> DataFrame:
    """Units each product will sell next month by exponential smoothing, and how far such forecasts were off.

    The level of a month is ``weight`` parts its demand and the rest the level
    before, beginning with the first month's demand.  ``error`` is the mean
    distance between demand and the level before over the last
    ``judged_months`` months, ``naive_error`` that between a month's demand and the
    one before.  Lines are summed per month first, so the fold runs over a
    short array of one number a month.
    """
    lines = drop_repeated_lines(sales.select("SalesLineId", "Brand", "SalesDate", "SalesQuantity"), "SalesLineId")
    month = (F.year("SalesDate") * 12 + F.month("SalesDate")).cast("int")
    months = lines.groupBy("Brand", month.alias("month")).agg(F.coalesce(F.sum("SalesQuantity"), F.lit(0)).alias("units"))
    latest = sales.select(F.max(month)).scalar()
    known = months.groupBy("Brand").agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"))
    known = known.withColumn("last", latest).withColumn("months", F.sequence("first", "last"))
    demand = F.transform("months", lambda m: F.coalesce(F.element_at("sold", m), F.lit(0)).cast("double"))
    rows = known.select("Brand", demand.alias("demand"))

    def step(state: Column, units: Column) -> Column:
        off, naive = F.abs(units - state["level"]), F.abs(units - state["before"])
        return F.struct((weight * units + (1 - weight) * state["level"]).alias("level"), units.alias("before"),
                        F.concat(state["off"], F.array(off)).alias("off"), F.concat(state["naive"], F.array(naive)).alias("naive"))

    none = F.array().cast("array<double>")
    start = F.struct(F.col("demand")[0].alias("level"), F.col("demand")[0].alias("before"), none.alias("off"), none.alias("naive"))
    rows = rows.withColumn("end", F.aggregate(F.slice("demand", F.lit(2), F.size("demand")), start, step))

    def recent_mean(errors: str) -> Column:
        last = F.slice(F.reverse(errors), 1, judged_months)
        return F.when(F.size(last) > 0, F.aggregate(last, F.lit(0.0), lambda a, b: a + b) / F.size(last))

    return rows.select("Brand", F.size("demand").cast("bigint").alias("n_months"), F.greatest("end.level", F.lit(0.0)).alias("forecast"),
                       recent_mean("end.off").alias("error"), recent_mean("end.naive").alias("naive_error"))


def products_ordered_together(purchases: DataFrame, least_orders: int = 10) -> DataFrame:
    """Every set of two or more products that at least ``least_orders`` purchase orders contain.

    ``lift`` compares the set's share of all orders with the one expected if
    its products were ordered independently.

    Sets grow by one product a pass, in ascending order.  An order keeps, for
    each set found in it, only the later products that often enough come with
    that set; equal orders are counted as one.  All passes are joins and sums
    over rows, so no task holds more than its share of them.
    """
    order = ["VendorNumber", "PONumber"]
    lines = materialize(purchases.select(*order, "Brand").distinct())
    n = lines.select(*order).distinct().count()
    single = materialize(lines.groupBy("Brand").agg(F.count(F.lit(1)).alias("n_orders")).where(F.col("n_orders") >= least_orders))
    baskets = (lines.join(single, "Brand", "left_semi").groupBy(*order).agg(F.sort_array(F.collect_list("Brand")).alias("later"))
               .groupBy("later").agg(F.count(F.lit(1)).alias("n")))
    left = materialize(baskets.select(F.monotonically_increasing_id().alias("basket"), "n", F.array().cast("array<bigint>").alias("brands"), "later"))
    found = []
    while True:
        grown = left.select("basket", "n", "brands", "later", F.posexplode("later").alias("at", "brand")).select(
            "basket", "n", F.concat("brands", F.array("brand")).alias("brands"), F.expr("slice(later, at + 2, size(later))").alias("later"))
        held = grown.select("basket", "n", "brands", F.explode("later").alias("brand"))
        sets = materialize(held.groupBy("brands", "brand").agg(F.sum("n").alias("n_orders")).where(F.col("n_orders") >= least_orders))
        found.append(sets.select(F.concat("brands", F.array("brand")).alias("brands"), "n_orders"))
        if sets.isEmpty():
            break
        left = materialize(held.join(sets, ["brands", "brand"], "left_semi").groupBy("basket", "n", "brands")
                           .agg(F.sort_array(F.collect_list("brand")).alias("later")).where(F.size("later") > 1))
    alone = single.select(F.col("Brand").alias("brand"), (F.col("n_orders") / F.lit(n)).alias("alone"))
    rows = reduce(DataFrame.unionByName, found).withColumn("share", F.col("n_orders") / F.lit(n))
    return (rows.withColumn("brand", F.explode("brands")).join(alone, "brand").groupBy("brands", "n_orders", "share")
            .agg(F.product("alone").alias("expected"))
            .select("brands", "n_orders", "share", (F.col("share") / F.col("expected")).alias("lift")))


def fewest_vendors(purchases: DataFrame, *suppliers: DataFrame, at_once: int = 500_000) -> DataFrame:
    """A short list of vendors that together can supply every product in ``purchases``.

    Each step takes the vendor that can supply the most products still open,
    the smallest number first.  A vendor can supply what ``purchases`` or one
    of the ``suppliers`` tables names it for.

    Products with the same vendors are counted together.  A pass looks at the
    vendors with the most open products, as many as have ``at_once`` products
    together, and counts how many products each combination of them has.  From
    these numbers steps are taken for as long as no other vendor can be ahead:
    its count can only have fallen.  So one pass settles hundreds of vendors,
    and what it brings together stays bounded.
    """
    can = reduce(DataFrame.unionByName, [t.select("VendorNumber", "Brand") for t in (purchases, *suppliers)])
    left = materialize(can.groupBy("Brand").agg(F.sort_array(F.collect_set("VendorNumber")).alias("vendors")).where(F.size("vendors") > 0)
                       .join(purchases.select("Brand").distinct(), "Brand", "left_semi")
                       .groupBy("vendors").agg(F.count(F.lit(1)).alias("n")))
    needed = left.agg(F.sum("n")).first()[0] or 0
    chosen: list[tuple[int, int, int, int, float]] = []
    covered = 0
    while covered < needed:
        counts = left.select(F.explode("vendors").alias("v"), "n").groupBy("v").agg(F.sum("n").alias("n"))
        first = counts.orderBy(F.desc("n"), "v").limit(MOST_VENDORS + 1).collect()
        k = max(1, sum(total <= at_once for total in accumulate(r.n for r in first[:MOST_VENDORS])))
        ahead, rival = {r.v: r.n for r in first[:k]}, first[k:k + 1]
        held = left.select(F.filter("vendors", lambda v: v.isin(list(ahead))).alias("held"), "n").where(F.size("held") > 0)
        taken = _take_steps(ahead, held.groupBy("held").agg(F.sum("n").alias("n")).collect(), (-rival[0].n, rival[0].v) if rival else None)
        for vendor, n in taken:
            covered += n
            chosen.append((len(chosen) + 1, vendor, n, covered, covered / needed))
        if covered < needed:
            left = materialize(left.where(~F.exists("vendors", lambda v: v.isin([vendor for vendor, _ in taken]))))
    return purchases.sparkSession.createDataFrame(
        chosen, "step int, VendorNumber bigint, n_new bigint, n_covered bigint, share_covered double")


def _take_steps(counts: dict[int, int], groups: list[Row], rival: tuple[int, int] | None) -> list[tuple[int, int]]:
    """The vendors to take one after the other, with the products each adds, until ``rival`` may be ahead."""
    having = defaultdict(set)
    for i, group in enumerate(groups):
        for vendor in group.held:
            having[vendor].add(i)
    queue = [(-n, vendor) for vendor, n in counts.items()]
    heapify(queue)
    taken = []
    while queue:
        n, vendor = heappop(queue)
        if -n != counts[vendor]:  # it has lost products since
            if counts[vendor]:
                heappush(queue, (-counts[vendor], vendor))
            continue
        if rival and (n, vendor) > rival:
            break
        taken.append((vendor, -n))
        for i in list(having[vendor]):
            for other in groups[i].held:
                counts[other] -= groups[i].n
                having[other].discard(i)
    return taken


# Reference SQL (DuckDB dialect): the same figures month by month.
DEMAND_FORECAST_SQL = """
WITH RECURSIVE lines AS (SELECT DISTINCT SalesLineId, Brand, SalesDate, SalesQuantity FROM retail_sales),
sums AS (SELECT Brand, year(SalesDate) * 12 + month(SalesDate) AS m, COALESCE(SUM(SalesQuantity), 0) AS units FROM lines GROUP BY ALL),
grid AS (SELECT Brand, unnest(range(MIN(m), (SELECT MAX(m) FROM sums) + 1)) AS m, MIN(m) AS first FROM sums GROUP BY Brand),
demand AS (SELECT grid.*, CAST(COALESCE(units, 0) AS DOUBLE) AS units FROM grid LEFT JOIN sums USING (Brand, m)),
levels AS (SELECT Brand, m, units, units AS level, CAST(NULL AS DOUBLE) AS off, CAST(NULL AS DOUBLE) AS naive FROM demand WHERE m = first
           UNION ALL SELECT d.Brand, d.m, d.units, d.units / 4 + 0.75 * l.level, abs(d.units - l.level), abs(d.units - l.units)
           FROM levels l JOIN demand d ON d.Brand = l.Brand AND d.m = l.m + 1)
SELECT Brand, COUNT(*) AS n_months, greatest(arg_max(level, m), 0) AS forecast,
       AVG(CASE WHEN m > (SELECT MAX(m) FROM sums) - 3 THEN off END) AS error,
       AVG(CASE WHEN m > (SELECT MAX(m) FROM sums) - 3 THEN naive END) AS naive_error FROM levels GROUP BY Brand"""
