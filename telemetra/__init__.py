"""telemetra: host and process telemetry analytics on Apache Spark.

The library turns collector readings, scraped metrics-endpoint bodies and saved
range-query responses into labelled time series, and answers questions about
them with DataFrame plans that Catalyst can optimise and distribute.

Packages:

- ``telemetra.sources``   readers and writers: tables, response bodies,
                           exposition text, the query API, sample history.
- ``telemetra.functions`` column expressions (labels, values, counters).
- ``telemetra.operators`` DataFrame -> DataFrame building blocks.
- ``telemetra.plans``     runnable jobs and reports over a folder of tables.
- ``telemetra.streaming`` Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
