"""moodstream: sentiment analytics over social-media message streams, built on Spark.

The package reads comment and tweet archives or message-bus topics, validates and types
their JSON records, scores sentiment with a lexicon and rule words, and maintains word
rankings, smoothed sentiment trends and throughput statistics.  Every operator is a
``DataFrame -> DataFrame`` function that works on batch tables and, where it makes sense,
on Structured Streaming DataFrames.

Sub-packages:

* ``functions``  column-level helpers (JSON validation, tokenising, time formatting)
* ``operators``  DataFrame operators (word counts, trends, summaries, sentiment, dedupe)
* ``sources``    readers for topics and archives
* ``streaming``  long-running streaming jobs and their idempotent sinks
* ``plans``      ready-made jobs over a folder of tables, one function per report
"""

__version__ = "0.2.2"
