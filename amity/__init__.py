"""amity: social-graph and movie-ratings analytics on Spark DataFrames.

The package is organised by layer:

* ``amity.functions`` -- Column -> Column expressions (parsing, ages, labels).
* ``amity.operators`` -- reusable DataFrame -> DataFrame building blocks
  (friend sets, two-hop expansion, top-k per group, cogroup, global ranking).
* ``amity.sources`` -- table readers, raw-text parsers, text writers and the
  output-folder conventions used by jobs that persist results.
* ``amity.plans`` -- the analytical queries, each a function of DataFrames.
* ``amity.streaming`` -- Structured Streaming versions of the ratings jobs.
* ``amity.jobs`` -- one ``(spark, tables_dir)`` entry point per query.
"""

# Part of every persisted job folder, so resumable state written by one
# release is never resumed by another whose outputs may differ.
__version__ = "0.2.0"

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
