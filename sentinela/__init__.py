"""Epidemiological surveillance indicators as Spark DataFrame jobs.

The package turns raw test notifications, daily case series, severe
respiratory case records and population tables into weekly and daily
indicator tables: outcome counts by epidemiological week, positivity,
incidence and mortality per 100,000, growth and trend classes, size-class
rolling means, and severe-case counts by diagnosis and facility type.

Layout:

* ``functions``  - ``Column -> Column`` expressions (calendar, ratios, classes, text).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (filters, aggregates, windows).
* ``sources``    - table loading, CSV readers and writers, snapshot and merge storage.
* ``plans``      - end-to-end pipelines and the jobs that run them over a table folder.
* ``streaming``  - Structured Streaming versions of the weekly aggregations.
"""

__version__ = "0.1.0"
