"""martforge: a retail analytics warehouse built on Spark DataFrames.

Raw extracts of an online shop (an order log, a site-activity log, a market
research file, an item price log and the delivered CSV reports) are loaded
into typed stage tables, narrowed into prod snapshots and rebuilt into a star
schema of calendar, customer, item and city dimensions with daily sales and
activity facts.

Subpackages:

* ``functions`` - reusable column expressions (dates, money, CSV text rules);
* ``sources``   - readers and writers at the edges (Parquet, CSV, report files, JDBC);
* ``operators`` - DataFrame-to-DataFrame transformations (dimensions, facts, prices, checks);
* ``plans``     - stored-table workflows (warehouse layers, loads, refreshes, merges);
* ``streaming`` - Structured Streaming versions of the loads and facts.

``martforge.jobs`` wires them into runnable jobs that take a source folder.
"""

__version__ = "0.1.0"
