"""randflow: telecom usage and billing jobs on Spark.

The package loads daily subscriber, tariff, enrolment and call-detail feeds,
validates and quarantines bad rows, merges accepted rows into core tables with
change history, rates usage into monthly invoices, applies payments and builds
notifications and reports. Every job is a DataFrame plan: Catalyst optimises it
and executors run it; nothing passes whole through the driver.

Layout:

* ``functions`` - column expressions shared by the jobs (formats, parsing, rules).
* ``sources``   - reading tables and feed files, typing feed text, writing outputs.
* ``operators`` - table-level operators: DataFrames in, DataFrames out.
* ``plans``     - end-to-end jobs that compose operators and write their outputs.
* ``streaming`` - the CDR feed as a Structured Streaming source.
"""

from randflow.settings import RunSettings

__all__ = ["RunSettings"]
