"""meterline: cost attribution and chargeback for shared compute, on Apache Spark.

The library prices metered usage with dated list prices, assigns spend to
tenants (by tag, by principal mapping or by identity), splits shared SQL
warehouse cost over individual statements by compute time, and checks the
result against the bill.  Every operator is a function from DataFrames to a
DataFrame, so the whole job is one Catalyst plan that Spark can prune, push
down and distribute.

Sub-packages:

- ``sources``   declared schemas, table loading, ingestion and the mapping table
- ``functions`` column expressions (time buckets, tenant tiers, weights, labels)
- ``operators`` reusable DataFrame operators (pricing, snapshots, allocation, ranking)
- ``plans``     end-to-end reports, checks, insights and stored-cost jobs
- ``streaming`` Structured Streaming versions of pricing and allocation
"""

from meterline.window import ReportWindow, DEFAULT_WINDOW

__all__ = ["ReportWindow", "DEFAULT_WINDOW"]
