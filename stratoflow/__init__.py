"""stratoflow: Spark jobs for weather observation feeds, wind-sensor streams and
versioned booking records.

Sub-packages:

* ``functions`` - column expressions (time parsing, sensor line fields, cell text).
* ``sources``   - typed readers and writers (weather documents, booking CSV,
  landing areas, delimited text, the column-family cell store, HTTP fetches).
* ``operators`` - reusable DataFrame transforms (latest rows, trends, gaps,
  sliding windows, dense sequences, flattening).
* ``streaming`` - Structured Streaming jobs (sensor windows, continuous ingest,
  snapshot polling).
* ``plans``     - the end-to-end jobs and reports, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
