"""Bootstrap confidence interval for the difference in footfall between rainy and dry days."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weathermart.functions.weather import DRY, RAINY
from weathermart.plans.silver import CITY_DAY_KEY

_RESULT_SCHEMA = (
    "category_name string, rainy_days bigint, dry_days bigint, "
    "difference double, lower_bound double, upper_bound double"
)


def rain_effect_interval(
    category_days: DataFrame, resamples: int = 2000, confidence: float = 0.95
) -> DataFrame:
    """Return mean rainy minus mean dry city-day sales per category, with a confidence interval.

    A city-day with sales only in other categories counts as zero. Resampling city-days is
    equivalent to one multinomial draw from the histogram of their values, so Spark aggregates each
    category to that histogram. Its values are distinct integers, so n sales produce at most
    sqrt(2n) rows per rain label.
    """
    day_counts_df = category_days.groupBy("rain_category").agg(
        F.count_distinct(*CITY_DAY_KEY)
    )
    day_counts = {RAINY: 0, DRY: 0} | dict(day_counts_df.collect())
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    # Nested so that it is pickled by value and executors do not need to import this package.
    def bootstrap_category(histogram: pd.DataFrame) -> pd.DataFrame:
        category = histogram["category_name"].iloc[0]
        rng = np.random.default_rng(zlib.crc32(category.encode()))
        means, resampled_means = {}, {}
        for label, num_days in day_counts.items():
            bins = histogram[histogram["rain_category"] == label].sort_values(
                "transactions"
            )
            values = np.append(bins["transactions"], 0)
            probs = np.append(bins["count"], num_days - bins["count"].sum()) / max(
                num_days, 1
            )
            means[label] = values @ probs if num_days else np.nan
            totals = [
                rng.multinomial(num_days, probs) @ values for _ in range(resamples)
            ]
            resampled_means[label] = np.divide(
                totals, num_days if num_days >= 2 else np.nan
            )
        bounds = np.quantile(resampled_means[RAINY] - resampled_means[DRY], quantiles)
        return pd.DataFrame(
            [(category, *day_counts.values(), means[RAINY] - means[DRY], *bounds)]
        )

    histograms = category_days.groupBy(
        "category_name", "rain_category", "transactions"
    ).count()
    return histograms.groupBy("category_name").applyInPandas(
        bootstrap_category, _RESULT_SCHEMA
    )
