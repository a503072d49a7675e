"""shoprisk: order-risk analytics for an online shop, written as Spark DataFrame jobs.

The library cleans the shop's raw tables (accounts, visits, orders, order lines,
payment attempts, shipments, refunds, coupons and the product catalogue), joins them
into one row per order, derives explainable zero-or-one risk signals, scores every
order with two weighted models and turns the scores into bands, a ranked review
queue, weekly per-account summaries and business reports.

Layout:

* ``sources``   declared schemas, readers that keep file order, atomic table writers
* ``functions`` column expressions (flags, week starts, text normalising, formatting)
* ``operators`` reusable DataFrame -> DataFrame steps (dedup, rollups, ranks, rings)
* ``plans``     the jobs and reports, each a function of a ``RiskWorkspace``
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
