"""KPI formulas over summary columns.

Money stays exact (decimal); ratios are doubles computed with ``try_divide``
so a zero divisor gives NULL instead of an error, and the callers turn that
NULL into 0 where the KPI table asks for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_profit(sales: Column | str, purchases: Column | str) -> Column:
    """Sales minus purchases, but 0 when either side is 0 or missing."""
    s, p = _col(sales), _col(purchases)
    zero = F.lit(0)
    return F.coalesce(F.nullif(s, zero) - F.nullif(p, zero), zero)


def plain_gross_profit(sales: Column | str, purchases: Column | str) -> Column:
    """Sales minus purchases with missing values taken as 0.

    A product that was bought but never sold loses its whole purchase cost.
    """
    zero = F.lit(0)
    return F.coalesce(_col(sales), zero) - F.coalesce(_col(purchases), zero)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def profit_margin(profit: Column | str, sales: Column | str) -> Column:
    """Gross profit as a percent of sales; 0 when sales are 0 or missing."""
    return F.coalesce(_ratio(_col(profit), _col(sales)) * 100.0, F.lit(0.0))


def stock_turnover(sold_qty: Column | str, bought_qty: Column | str) -> Column:
    """Units sold per unit bought; 0 when nothing was bought. May exceed 1."""
    return F.coalesce(_ratio(_col(sold_qty), _col(bought_qty)), F.lit(0.0))


def sales_to_purchase_ratio(sales: Column | str, purchases: Column | str) -> Column:
    """Sales dollars per purchase dollar; 0 when purchases are 0."""
    return F.coalesce(_ratio(_col(sales), _col(purchases)), F.lit(0.0))


def unit_purchase_price(dollars: Column | str, quantity: Column | str) -> Column:
    """Average cost per unit bought; NULL when the quantity is 0 or missing."""
    return _ratio(_col(dollars), _col(quantity))


def unsold_inventory_value(bought_qty: Column | str, sold_qty: Column | str,
                           price: Column | str) -> Column:
    """(units bought - units sold) x unit cost, exact; negative when oversold."""
    return (_col(bought_qty) - _col(sold_qty)).cast("decimal(20,0)") * _col(price)
