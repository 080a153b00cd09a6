"""Distributed data work for the life cycle of a tabular regression model.

Raw lab drops become bronze, silver and gold tables; gold rows train an
elastic-net model; fitted models score new samples; run and version tables
decide which model is released. Every step is a Spark DataFrame job.
"""

__version__ = "0.1.0"
