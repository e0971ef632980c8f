"""Vehicle-retail analytics on Spark.

A library of DataFrame operators over a car dealership's operational tables:
catalog search, customer histories, sales and lead reports, data-quality
checks, ordered application of admin change requests, lead intake with
customer matching, and streaming intake. Operators take and return
DataFrames; the functions in ``showroom.plans`` load the stored tables from a
folder and run one job each.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
