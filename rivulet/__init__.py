"""rivulet: stream summaries, log roll-ups, word counts and basket mining on Spark.

The package is a set of DataFrame-to-DataFrame operators (``rivulet.operators``)
built from Spark's own column expressions, the sources and sinks that feed them
(``rivulet.sources``, ``rivulet.streaming``), and query plans over a folder of
tables (``rivulet.plans``).  Every operator works the same on a static table and
on a micro-batch of a stream.
"""

__version__ = "0.1.0"
