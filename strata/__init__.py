"""strata: an order, customer and supplier warehouse built on Spark.

Raw exports (bronze) are reduced to one current version per key, enriched
and upserted into silver tables, aggregated into gold tables, profiled,
checked for quality, masked by role and analysed (RFM segmentation, sales
trends, product rankings, retention).  Every job is a function from
DataFrames to DataFrames; I/O sits at the edges in ``strata.sources``.
"""

__all__ = ["schemas", "operators", "sources", "functions", "plans", "streaming"]
