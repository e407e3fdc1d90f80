"""Land carbon accounting on Spark.

Builds a county carbon inventory from per-pixel vegetation, farm-survey and
soil tables: a pixel ledger of carbon stocks and fertilizer emissions,
summaries by land class and survey year, trend-based baselines, map rasters
and practice potentials, all as DataFrame transforms.
"""

__version__ = "0.1.0"
