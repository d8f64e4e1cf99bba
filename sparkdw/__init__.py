"""sparkdw: load and maintain a brokerage star-schema warehouse with Spark.

The package turns raw brokerage feeds (a customer action log, quarterly
fixed-width company filings, HR, prospect, trade, cash, holding, watch and
daily-market feeds) into type-2 dimensions, facts, data-quality messages and
audit counters, for one historical batch and any number of incremental ones.

Layout:

* ``sources``   readers for the feeds (Parquet tables, delimited, fixed-width,
                XML and change-data-capture files) and warehouse sinks
* ``functions`` scalar Column expressions (phones, gender, nameplates, ...)
* ``operators`` reusable DataFrame operators (SCD2 replay, point-in-time
                joins, running and rolling measures, conformance checks)
* ``plans``     the table loads, analytics and audit jobs composed from them
* ``streaming`` Structured Streaming jobs over arriving change files
"""

__all__ = ["session"]
