"""Statistical and learned detectors, each fitted and scored per ticker on Spark.

Every detector returns one row per scored unit (a bar, a ticker-day or a
ticker) with its score and a boolean flag. Inputs are distinct bars; rows whose
inputs are NULL are left out before fitting.
"""
