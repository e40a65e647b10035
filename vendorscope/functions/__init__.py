"""Column expressions: KPI formulas, amount labels, rounding and text parsing.

Every function returns a native ``Column`` so it runs inside whole-stage
code generation; none of them is a Python UDF.
"""

from vendorscope.functions.amounts import abbreviate_amount, round_half_even
from vendorscope.functions.kpi import (
    gross_profit,
    plain_gross_profit,
    profit_margin,
    sales_to_purchase_ratio,
    stock_turnover,
    unit_purchase_price,
    unsold_inventory_value,
)
from vendorscope.functions.text import parse_volume

__all__ = [
    "abbreviate_amount",
    "gross_profit",
    "parse_volume",
    "plain_gross_profit",
    "profit_margin",
    "round_half_even",
    "sales_to_purchase_ratio",
    "stock_turnover",
    "unit_purchase_price",
    "unsold_inventory_value",
]
