"""pedalflow: roadside traffic-count survey analytics on Spark.

Repairs and types raw count files, keeps a Parquet lake of count rows, joins them
to the site register and computes weekday flows, change against baseline years,
network cycle-km and intensity, plus data-quality and analysis reports. Every job
is a function over DataFrames built from Spark's own expressions.
"""

__version__ = "0.1.0"
