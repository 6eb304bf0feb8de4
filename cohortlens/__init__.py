"""Product analytics for a two-sided creator marketplace, built on Spark DataFrames.

The package turns raw marketplace tables (users, app events, payments, deals,
social-post and account snapshots) into cohort retention, lifetime value,
creator responsiveness, post engagement and dashboard metric tables.

Layout:

* ``sources``   - declared table schemas, readers and table writers.
* ``functions`` - column expressions (labels, tiers, date rules, parsing).
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - report-level compositions of operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``jobs``      - one function per report taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
