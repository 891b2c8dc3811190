"""bourse: stock-quote analytics on Spark.

Batch and streaming jobs over price bars, raw tick messages, vendor quote
responses and rolling quote statistics, written with the DataFrame API and
Structured Streaming so that the same code runs on a laptop and on a cluster.

Sub-packages:

* ``functions`` - column expressions (exchange clock, number parsing, exact
  means, tick ordering keys).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (growth, bars,
  quote summaries, rolling statistics, decoders, serving reads).
* ``sources`` - readers and writers for bar files, tick messages and the
  keyed statistics table.
* ``plans`` - batch jobs and the named queries over stored tables.
* ``streaming`` - Structured Streaming jobs over tick messages and
  statistics writes.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
