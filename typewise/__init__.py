"""typewise: author profiling on Spark.

Reads labelled author lists, profile snapshots and archived posts, derives
22 behavioural and linguistic features per author, and trains, applies and
evaluates a nearest-centroid classifier for personality types (or any other
label).  Every step is a lazy DataFrame transformation; the jobs in
:mod:`typewise.jobs` wire them to tables stored as Parquet.
"""

__all__ = ["schema"]
