"""Review warehouse on Spark.

Turns raw business, user, review, tip, check-in and review-text data into a
dimensional warehouse: business, location and user dimensions, daily
check-ins, tips and reviews, and yearly business and user facts with top
keywords.  Every transform is a DataFrame-in, DataFrame-out function built
from Spark's own operators, so Catalyst plans and distributes the work.

Layout:

* ``functions``  - column expressions (parsing, tokenising, content hashes)
* ``operators``  - generic DataFrame operators (top-k, dense numbering,
  occurrence keys, key and reference checks, sketches, rank propagation)
* ``sources``    - readers and writers (Parquet, JSON Lines, JSON arrays,
  CSV, JDBC) and the versioned table store
* ``plans``      - the warehouse dataflows themselves
* ``streaming``  - Structured Streaming versions of the incremental loads
* ``jobs``       - one callable per named job, reading a folder of raw tables
"""

__version__ = "0.1.0"
