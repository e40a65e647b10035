"""vendorscope: procurement and inventory analytics on Spark.

The library turns four raw tables of a retail drinks business -- purchase
order lines, the vendor price list, store sales lines and vendor freight
invoices -- into a vendor-by-product summary, derives profit, margin and stock
turnover for every row, and answers business questions over the result: top
sellers, purchase concentration, promotion candidates, bulk pricing, slow
stock, unsold capital and whether margins differ between high and low sellers.

Every step is a lazy ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans the whole chain and the work runs distributed.
"""

__version__ = "0.1.0"
