"""quarry: batch and streaming data jobs written as PySpark DataFrame plans.

Subpackages:

* ``sources``   -- readers and writers for raw inputs (ragged traffic logs,
  payment messages, filler-padded text, directory trees).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (inverted
  index, distinct counting, cell-table edits, relational reports, file layout).
* ``streaming`` -- Structured Streaming jobs with checkpoints and keyed sinks.
* ``functions`` -- small column expressions shared by the above.
* ``plans``     -- ready-made jobs that read a folder of Parquet tables and
  return one result DataFrame each.
"""

__all__ = ["operators", "sources", "streaming", "functions", "plans"]
