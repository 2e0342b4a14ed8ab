"""arcflow: road-sensor traffic analytics on PySpark.

The package turns periodic XML snapshots of a city's road sensors into a
readings table and computes flow, congestion and data-quality results from it
with DataFrames, Spark SQL and Structured Streaming.

Layout:

* ``functions``  column expressions (text-to-number rules, time keys, text formats)
* ``sources``    readers for readings, the catalog, landed snapshot files and GML
* ``sinks``      writers for the tab-separated result files, CSV and typed tables
* ``operators``  DataFrame -> DataFrame analyses (aggregates, rankings, checks)
* ``plans``      end-to-end jobs that read tables, run operators and write results
* ``streaming``  incremental ingest and running aggregates over landed files
"""

__version__ = "0.1.0"
