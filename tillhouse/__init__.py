"""tillhouse: a retail sales warehouse built with Spark DataFrames.

Raw sales extracts (wide text rows, one per sale line, with store, customer,
product and loyalty attributes repeated on every row) are cleaned into a typed
staging table, modelled as a snowflake schema (calendar, store, customer,
product and loyalty dimensions around a sales fact), checked for key and null
violations, and summarised by business KPIs.

Sub-packages:

* ``functions`` - column expressions that clean numbers, dates and text.
* ``sources``   - the landing-folder listing, extract rows and CSV folders.
* ``operators`` - generic DataFrame operators (latest row per key, dated
  versions, surrogate keys, key checks, exact order statistics).
* ``plans``     - the warehouse tables, checks and KPI queries.
* ``streaming`` - Structured Streaming versions of the fact and dimension loads.
"""

__all__ = ["schema"]
