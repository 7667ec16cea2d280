"""Real-estate accounting on Spark.

From the tables of a property agency's ERP (people, properties, leases, renewals,
sales, receivables, payables and the chart of accounts) this package maintains
the lease book, posts management fees, commission instalments, recurring costs,
marketing spend and revenue tax in exact decimal arithmetic, rolls them into a
signed ledger and a monthly income statement, and checks the tables against the
ERP's rules.

Layout:

* ``functions`` - column expressions (text cleaning, dates, keyed random draws).
* ``sources``   - typed reads of the ERP tables, sinks, views and JDBC.
* ``operators`` - DataFrame-to-DataFrame operators, generic and business.
* ``plans``     - runnable jobs: each takes ``(spark, root)`` and returns a DataFrame.
* ``streaming`` - Structured Streaming jobs over arriving receivables and payables.
"""

__version__ = "0.1.0"
