"""Statistical models. Aggregation runs in Spark; only bounded-size parameters reach the driver.

See ``weathermart.analytics`` for the definition of ``category_days``.
"""
