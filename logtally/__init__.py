"""logtally: log, text and table analytics as composable Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions (Java-style splitting, UTF-16 lengths,
  strict number parsing, JSON object fields, report days).
* ``sources`` - declared table schemas and parsers for raw landed lines.
* ``operators`` - reusable DataFrame operators (allow-list filters, distinct
  counts, top-n per group, cogroup, global positions, sketches, shared values).
* ``sinks`` - writers with explicit save modes, partition replacement and
  catalog tables.
* ``plans`` - the end-to-end jobs, each a function of ``(spark, root)`` where
  ``root`` is the folder holding the input tables.
* ``streaming`` - Structured Streaming versions of the daily reports.
* ``cli`` - runs any batch job from the command line and writes its result.
"""

__all__ = ["cli", "functions", "operators", "plans", "sinks", "sources", "streaming"]
