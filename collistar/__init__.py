"""collistar: a Spark-native warehouse for incident records such as traffic collisions.

Raw records arrive as all-string rows from an open-data feed. The library keeps the
current version of each record, filters and cleans it into a typed staging table,
maintains reviewable label-correction tables, builds a star schema (label, time,
address and coordinate dimensions plus an accident fact) with stable keys, and
answers OLAP cube and dashboard queries over it. Every step is a DataFrame
function, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
