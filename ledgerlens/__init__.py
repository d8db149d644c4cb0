"""ledgerlens: bank-ledger analytics and anti-money-laundering monitoring on Spark.

The package is a set of DataFrame functions over five ledger tables (branches,
customers, accounts, bank_transactions, compliance_flags) plus a landed text
feed.  Everything is expressed with the DataFrame API so that Catalyst prunes
columns, pushes filters into the Parquet scan and plans partial aggregation.

Layout:

* ``sources``    -- reading and writing tables (Parquet, CSV, JSON, JDBC).
* ``functions``  -- column expressions: exact rounding, rule lists, scoring.
* ``operators``  -- reusable relational building blocks (dedupe, burst
                    windows, connected components).
* ``plans``      -- the jobs: quality checks, enrichment, rules, views,
                    measures, insights, dashboard datasets, loads, exports.
* ``streaming``  -- Structured Streaming versions of the monitoring jobs.
"""

from ledgerlens.sources.tables import Ledger, read_table

__all__ = ["Ledger", "read_table"]
