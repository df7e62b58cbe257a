"""soundstage: a PySpark engine that loads and reports on a music catalogue.

Raw track and artist records (landed CSV files, or tables holding one row per
CSV record) are typed, cleaned, filtered and validated with Spark's built-in
functions, normalised into two entity tables and two bridge tables, written as
Parquet or JDBC tables, and reported on through three published views plus a
set of catalogue analytics, streaming jobs and approximate summaries.
"""

__version__ = "0.1.0"
