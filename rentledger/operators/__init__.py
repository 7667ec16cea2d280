"""DataFrame-to-DataFrame operators.

Generic relational building blocks (``joins``, ``periods``, ``ids``, ``sampling``,
``append``) and the accounting rules built on them (``leases``, ``postings``,
``ledger``, ``metrics``, ``quality``). None of them collects table data to the
driver; all run as Spark plans.
"""
