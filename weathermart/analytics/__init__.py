"""Analytics on sales, prices and weather.

Most analyses read the aggregates from ``plans.silver.daily_totals`` rather than individual sales.
Daily category totals aggregate the silver sales by ``category_name``: one row per city, day and
category with its weather, ``transactions`` and ``revenue``. Daily city totals omit the category.
"""
