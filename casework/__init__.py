"""Case-management analytics on Spark.

The package turns the tables of a human-services organisation (clients, staff,
sessions, service contacts, outcome assessments, application accounts and the
web application's request log) into reports, dashboard KPIs, lookups, validated
ingests, integrity findings and continuously updated streams.  Every operator is
a plain function from DataFrames to DataFrames built from Spark's own
expressions, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
