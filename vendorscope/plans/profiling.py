"""Profiles of the summary and KPI tables: types, missing values, distributions.

Columns are profiled together: the table is unpivoted to (col_name, value)
once and every statistic is a grouped job keyed by col_name, instead of one
job per column.  Tables that are bounded by the number of columns (ranges,
fences, moments) are broadcast back to the values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.functions.kpi import plain_gross_profit
from vendorscope.functions.text import parse_volume
from vendorscope.operators.materialize import materialize
from vendorscope.operators.quantiles import approx_quantiles, exact_quantiles, widen
from vendorscope.operators.stats import (
    binned_density_curve,
    box_stats as box_figures,
    correlation_matrix as pearson_matrix,
    density_curve,
    histogram,
    long_values,
)
from vendorscope.plans.kpis import NUMERIC_KPI_COLUMNS

THRESHOLD_COLUMNS = ("TotalSalesDollars", "ProfitMargin")
THRESHOLD_PROBS = (0.15, 0.25, 0.75, 0.85)
ROW_LABEL = ["VendorNumber", "VendorName", "Brand", "Description"]


def _column_list(spark: SparkSession, cols) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "col_name string, _pos int")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: col_name, its Spark type name and how many rows hold NULL.

    A single aggregation pass counts NULLs (and NaN, which counts as missing)
    for every column; ``stack`` turns the one-row result into long form.
    """
    counts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        counts.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*counts)
    pieces = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', `{f.name}`"
                       for f in df.schema.fields)
    return wide.selectExpr(f"stack({len(df.columns)}, {pieces}) AS (col_name, dtype, n_null)")


def numeric_columns(kpis: DataFrame) -> DataFrame:
    """The 16 numeric KPI columns, identifiers included, values unchanged."""
    return kpis.select(*NUMERIC_KPI_COLUMNS)


def distinct_values(kpis: DataFrame, cols=("VendorName", "Description")) -> DataFrame:
    """(col_name, value) for every distinct value of each text column, compared exactly."""
    parts = [kpis.select(F.lit(c).alias("col_name"), F.col(c).alias("value")).distinct()
             for c in cols]
    return reduce(DataFrame.unionByName, parts)


def min_gross_profit(summary: DataFrame) -> DataFrame:
    """One row: the smallest plain gross profit, unsold stock counted as a loss."""
    profit = plain_gross_profit("TotalSalesDollars", "TotalPurchaseDollars")
    return summary.agg(F.min(profit).cast("decimal(26,2)").alias("min_gross_profit"))


def volume_cast(prices: DataFrame, strict: bool = False) -> DataFrame:
    """Each distinct Volume text with the millilitres it spells and whether it parsed.

    With ``strict=True`` the job fails on the executors at the first text
    that is not a number.
    """
    texts = prices.select("Volume").where(F.col("Volume").isNotNull()).distinct()
    ml = parse_volume("Volume")
    if strict:
        ml = F.when(ml.isNull(), F.raise_error(F.concat(
            F.lit("Volume is not a number: '"), F.col("Volume"), F.lit("'")))).otherwise(ml)
    return texts.select("Volume", ml.alias("volume_ml")).withColumn(
        "parsed", F.col("volume_ml").isNotNull())


def _describe(values: DataFrame, quartiles: DataFrame) -> DataFrame:
    v = F.col("value")
    moments = values.groupBy("col_name").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    wide = widen(quartiles, {"p25": 0.25, "p50": 0.5, "p75": 0.75}, ["col_name"])
    names = F.broadcast(_column_list(values.sparkSession, NUMERIC_KPI_COLUMNS))
    return (names.join(moments, "col_name", "left").join(wide, "col_name", "left")
            .select("col_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "mean", "std", "min", "p25", "p50", "p75", "max"))


def describe_numeric(kpis: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every numeric KPI column."""
    values = long_values(materialize(kpis.select(*NUMERIC_KPI_COLUMNS)), NUMERIC_KPI_COLUMNS)
    q = exact_quantiles(values, "value", [0.25, 0.5, 0.75], ["col_name"])
    return _describe(values, q)


def approx_describe_numeric(kpis: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``describe_numeric`` with sketch-based quartiles (rank error under n / accuracy)."""
    values = long_values(materialize(kpis.select(*NUMERIC_KPI_COLUMNS)), NUMERIC_KPI_COLUMNS)
    q = approx_quantiles(values, "value", [0.25, 0.5, 0.75], ["col_name"], accuracy)
    return _describe(values, q)


def _thresholds(clean: DataFrame, quantiles: DataFrame) -> DataFrame:
    spark = clean.sparkSession
    grid = spark.createDataFrame([(c, float(p)) for c in THRESHOLD_COLUMNS for p in THRESHOLD_PROBS],
                                 "col_name string, p double")
    return F.broadcast(grid).join(quantiles, ["col_name", "p"], "left").select("col_name", "p", "value")


def quantile_thresholds(clean: DataFrame) -> DataFrame:
    """Exact sales and margin quantiles at 0.15, 0.25, 0.75 and 0.85 over the rows."""
    q = exact_quantiles(long_values(materialize(clean.select(*THRESHOLD_COLUMNS)), THRESHOLD_COLUMNS), "value", THRESHOLD_PROBS, ["col_name"])
    return _thresholds(clean, q)


def approx_quantile_thresholds(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``quantile_thresholds`` from a mergeable sketch, for very large inputs."""
    q = approx_quantiles(long_values(clean, THRESHOLD_COLUMNS), "value", THRESHOLD_PROBS,
                         ["col_name"], accuracy)
    return _thresholds(clean, q)


def _per_source(sources: dict[str, DataFrame], build) -> DataFrame:
    parts = []
    for name, df in sources.items():
        values = long_values(df, NUMERIC_KPI_COLUMNS)
        parts.append(build(values).select(F.lit(name).alias("source"), "*"))
    return reduce(DataFrame.unionByName, parts)


def kpi_histograms(sources: dict[str, DataFrame], bins: int = 30) -> DataFrame:
    """Thirty-bin histograms of every numeric KPI column, per named source table."""
    return _per_source(sources, lambda v: histogram(v, ["col_name"], bins))


def kpi_density_curves(sources: dict[str, DataFrame], points: int = 200) -> DataFrame:
    """Exact Gaussian density curves of every numeric KPI column, per named source table."""
    return reduce(DataFrame.unionByName, [
        density_curve(df, NUMERIC_KPI_COLUMNS, points).select(F.lit(name).alias("source"), "*") for name, df in sources.items()])


def approx_density_curves(sources: dict[str, DataFrame], points: int = 200) -> DataFrame:
    """Density curves from linearly pre-binned values, a labelled approximation."""
    return _per_source(sources, lambda v: binned_density_curve(v, ["col_name"], points))


def box_stats(kpis: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts of every numeric KPI column with values."""
    wide = materialize(kpis.select(*NUMERIC_KPI_COLUMNS))
    figures, _ = box_figures(long_values(wide, NUMERIC_KPI_COLUMNS), ["col_name"])
    return figures.select("col_name", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def outlier_rows(kpis: DataFrame) -> DataFrame:
    """Every (KPI row, column) whose value lies strictly outside the column's box-plot fences."""
    wide = materialize(kpis.select(*dict.fromkeys([*ROW_LABEL, *NUMERIC_KPI_COLUMNS])))
    values = long_values(wide, NUMERIC_KPI_COLUMNS, keys=ROW_LABEL)
    _, fences = box_figures(values, ["col_name"])
    v = F.col("value")
    return (values.where(v.isNotNull()).join(F.broadcast(fences), "col_name")
            .where((v < F.col("_lo")) | (v > F.col("_hi")))
            .select(*ROW_LABEL, "col_name", "value"))


def correlation_matrix(clean: DataFrame) -> DataFrame:
    """Pearson r of every ordered pair of numeric KPI columns."""
    return pearson_matrix(clean, NUMERIC_KPI_COLUMNS)


# Reference SQL (DuckDB dialect), over the stored tables ``kpis`` and ``clean``.
def _long(table: str, keys: str = "") -> str:
    """Unpivot the numeric KPI columns of ``table`` into (keys, col_name, value double)."""
    parts = [f"SELECT {keys}'{c}' AS col_name, CAST({c} AS DOUBLE) AS value FROM {table}"
             for c in NUMERIC_KPI_COLUMNS]
    return "\nUNION ALL\n".join(parts)


# Summary columns with the Spark type names the summary is declared with.
SUMMARY_DTYPES = [
    ("VendorNumber", "bigint"), ("VendorName", "string"), ("Brand", "bigint"),
    ("Description", "string"), ("PurchasePrice", "decimal(10,2)"), ("ActualPrice", "decimal(10,2)"),
    ("Volume", "string"), ("TotalPurchaseQuantity", "bigint"), ("TotalPurchaseDollars", "decimal(25,2)"),
    ("TotalSalesQuantity", "bigint"), ("TotalSalesDollars", "decimal(25,2)"),
    ("TotalSalesPrice", "decimal(20,2)"), ("TotalExciseTax", "decimal(25,2)"),
    ("FreightCost", "decimal(25,2)"),
]


def _column_profile_sql() -> str:
    parts = [f"SELECT '{c}' AS col_name, '{t}' AS dtype, COUNT(*) - COUNT({c}) AS n_null FROM summary"
             for c, t in SUMMARY_DTYPES]
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()

NUMERIC_COLUMNS_SQL = ("SELECT " + ", ".join(NUMERIC_KPI_COLUMNS) + " FROM kpis")

DISTINCT_VALUES_SQL = ("""
SELECT DISTINCT 'VendorName' AS col_name, VendorName AS value FROM kpis
UNION ALL
SELECT DISTINCT 'Description' AS col_name, Description AS value FROM kpis""")

MIN_GROSS_PROFIT_SQL = (
    "SELECT MIN(COALESCE(TotalSalesDollars, 0) - COALESCE(TotalPurchaseDollars, 0)) "
    "AS min_gross_profit FROM summary")

VOLUME_CAST_SQL = """
SELECT Volume, volume_ml, volume_ml IS NOT NULL AS parsed FROM (
  SELECT DISTINCT Volume,
         CASE WHEN regexp_full_match(trim(Volume, ' ' || chr(9) || chr(10) || chr(13)),
                   '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(Volume, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS volume_ml
  FROM purchase_prices WHERE Volume IS NOT NULL)"""

DESCRIBE_NUMERIC_SQL = (f"""
SELECT col_name, COUNT(value) AS n, AVG(value) AS mean, stddev_samp(value) AS std,
       MIN(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, MAX(value) AS max
FROM ({_long('kpis')}) GROUP BY col_name""")

QUANTILE_THRESHOLDS_SQL = ("\nUNION ALL\n".join(
    f"SELECT '{c}' AS col_name, {p} AS p, quantile_cont(CAST({c} AS DOUBLE), {p}) AS value FROM clean"
    for c in THRESHOLD_COLUMNS for p in THRESHOLD_PROBS))

_BOX_SELECT = """
q AS (SELECT col_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM lv WHERE value IS NOT NULL GROUP BY col_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)"""

BOX_STATS_SQL = (f"""
WITH lv AS ({_long('kpis')}), {_BOX_SELECT}
SELECT f.col_name, q1, median, q3,
       MIN(CASE WHEN value >= lo AND value <= hi THEN value END) AS whisker_lo,
       MAX(CASE WHEN value >= lo AND value <= hi THEN value END) AS whisker_hi,
       COUNT(CASE WHEN value < lo OR value > hi THEN 1 END) AS n_outliers
FROM f JOIN lv ON f.col_name = lv.col_name WHERE value IS NOT NULL
GROUP BY f.col_name, q1, median, q3""")

OUTLIER_ROWS_SQL = (f"""
WITH lv AS ({_long('kpis', 'VendorNumber AS vn, VendorName AS vname, Brand AS br, Description AS de, ')}),
{_BOX_SELECT}
SELECT vn AS VendorNumber, vname AS VendorName, br AS Brand, de AS Description, lv.col_name, value
FROM lv JOIN f ON lv.col_name = f.col_name WHERE value < lo OR value > hi""")

KPI_HISTOGRAMS_SQL = (f"""
WITH lv AS (SELECT 'kpis' AS source, * FROM ({_long('kpis')})
         UNION ALL SELECT 'clean' AS source, * FROM ({_long('clean')})),
r AS (SELECT source, col_name,
             CASE WHEN MIN(value) = MAX(value) THEN MIN(value) - 0.5 ELSE MIN(value) END AS a,
             CASE WHEN MIN(value) = MAX(value) THEN MAX(value) + 0.5 ELSE MAX(value) END AS b
      FROM lv WHERE value IS NOT NULL GROUP BY source, col_name),
e AS (SELECT source, col_name, i AS bin,
             a + (i - 1) * ((b - a) / 30) AS lo,
             CASE WHEN i = 30 THEN b ELSE a + i * ((b - a) / 30) END AS hi
      FROM r, range(1, 31) t(i)),
c AS (SELECT e.source, e.col_name, e.bin, COUNT(lv.value) AS n
      FROM e LEFT JOIN lv ON lv.source = e.source AND lv.col_name = e.col_name
        AND lv.value >= e.lo AND (lv.value < e.hi OR (e.bin = 30 AND lv.value <= e.hi))
      GROUP BY e.source, e.col_name, e.bin)
SELECT e.source, e.col_name, e.bin, e.lo, e.hi, c.n
FROM e JOIN c ON e.source = c.source AND e.col_name = c.col_name AND e.bin = c.bin""")

CORRELATION_MATRIX_SQL = ("""
SELECT x.c AS col_x, y.c AS col_y,
       CASE WHEN regr_count(y.v, x.v) >= 2 AND regr_sxx(y.v, x.v) > 0 AND regr_syy(y.v, x.v) > 0
            THEN CASE WHEN x.c = y.c THEN 1.0
                      ELSE regr_sxy(y.v, x.v) / sqrt(regr_sxx(y.v, x.v) * regr_syy(y.v, x.v)) END
       END AS r
FROM (SELECT row_number() OVER () AS rid, * FROM clean) t,
     LATERAL (SELECT * FROM (VALUES """ + ", ".join(
    f"('{c}', CAST(t.{c} AS DOUBLE))" for c in NUMERIC_KPI_COLUMNS) + """) v(c, v)) x,
     LATERAL (SELECT * FROM (VALUES """ + ", ".join(
    f"('{c}', CAST(t.{c} AS DOUBLE))" for c in NUMERIC_KPI_COLUMNS) + """) v(c, v)) y
GROUP BY x.c, y.c""")
