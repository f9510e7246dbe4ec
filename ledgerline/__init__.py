"""Retail and supply-chain analytics on Spark.

Raw order, catalog, purchasing, production and inventory extracts become typed
staging datasets, business-rule models and BI marts; on top of them sit
read queries, reports, a metric layer, data-quality tests, incremental and
streaming maintenance jobs. Every job is a lazy DataFrame function.
"""

__version__ = "0.1.0"
