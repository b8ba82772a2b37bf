"""Generic DataFrame operators the warehouse is built from.

They take column names as arguments and know nothing about retail sales:

* ``latest``      - the latest row per key, and merging a batch into it.
* ``versions``    - dated versions (valid from / valid to) of a key's attributes.
* ``numbering``   - consecutive surrogate keys 1..n without a single-task sort.
* ``keys``        - primary-key, foreign-key and not-null violations as rows.
* ``order_stats`` - exact order statistics without a global sort.
* ``storage``     - writing, materialising and publishing tables.
"""
