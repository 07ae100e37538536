"""quayside: batch ETL and reporting jobs on Spark DataFrames.

Three small retail systems are covered: a data lake of daily order lines with a
customer dimension, a web shop, and a bike-parts warehouse, plus a
country-year health panel; ``quayside.streaming`` keeps the lake's daily
tables current while order lines arrive.  Every job is a declarative DataFrame plan, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans the
shuffles; only one-row results (check counts, the newest day) reach the driver.
"""

__version__ = "0.1.0"
