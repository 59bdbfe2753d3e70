"""payscope: customer and payment analytics on Spark DataFrames.

The library turns yearly payment transaction tables, two small dimensions
(scenario and status) and an RFM segment lookup into the analyses a payments
analytics team runs: failed-payment reports, top customers, spend versus
average, monthly trends and pivots, cohort retention matrices and RFM
segmentation, plus data-quality, streaming and incremental jobs.

Every analysis is a DataFrame-in, DataFrame-out function built from Spark
built-ins, so Catalyst plans it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
