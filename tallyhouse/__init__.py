"""tallyhouse: Spark-native business reporting for a vehicle dealer.

The package reads sales, inventory and expense tables, computes monthly
totals, product and category breakdowns and stock bands, publishes the
results as single-file CSV reports or column-oriented JSON, and generates
repeatable synthetic input tables of any size.

Layout:

* ``functions``  - ``Column`` helpers (dates, bands, keys, random draws).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``sources``    - table loading, CSV datasets, report registry, JSON export.
* ``plans``      - named queries over a folder of tables, plus the batch jobs.
* ``streaming``  - Structured Streaming versions of the reports.

Every operator is made of built-in Spark expressions; none collects data to
the driver or changes the caller's session settings.
"""

__version__ = "0.1.0"
