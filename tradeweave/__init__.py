"""tradeweave: long, consistent international-trade series on Spark.

Raw customs records arrive in three product classifications (HS 1992, SITC
Rev.1 and SITC Rev.2). The library converts them to HS 1992 through crosswalk
tables, rolls them up the code hierarchy, keeps the largest figure where the
sources overlap, nets out re-exports and re-imports, and publishes bilateral,
country, product and community tables with their dimensions.

Every operator is a function from DataFrames to a DataFrame and handles all
years in one plan; only ``sources`` and ``plans.jobs`` touch storage.
"""

__version__ = "0.1.0"
