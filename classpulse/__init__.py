"""classpulse: online-classroom telemetry on Spark.

Raw beacon access logs (query-string, JSON and encrypted payloads) are decoded
into normalized events, enriched with code maps, dimensions and IP geolocation,
aggregated into daily and cumulative metrics for institutions, lessons,
students and teachers, and merged into keyed reporting tables.  The same
DataFrame transforms serve batch files and Structured Streaming sources.

Package layout:

* ``functions``  Column-expression builders (text, JSON, time, cipher, IP).
* ``operators``  DataFrame -> DataFrame operators (decode, normalize, merge...).
* ``sources``    Readers and writers (tables, text, JSON, JDBC, Parquet).
* ``plans``      Whole jobs over a warehouse folder of tables.
* ``streaming``  Structured Streaming jobs built from the same operators.
"""

from classpulse.settings import DecodeSettings, MetricSettings

__all__ = ["DecodeSettings", "MetricSettings"]
