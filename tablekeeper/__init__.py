"""tablekeeper: lending, shop and circulation data jobs on Spark DataFrames.

The package is organised by role:

* ``sources``   - reading tables, their declared schemas and rule specs;
* ``functions`` - column helpers (SQL dialect rules, UUID text, SQL functions);
* ``operators`` - reusable table operators (constraints, mutations, keys, stock allocation);
* ``plans``     - the reports and jobs of each domain, built from the operators;
* ``streaming`` - Structured Streaming forms of the change-driven jobs.

Every function maps DataFrames to DataFrames; nothing collects table rows to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "runtime"]
