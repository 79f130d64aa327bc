"""lendwise: lending-library analytics and change jobs on Spark DataFrames.

Sub-packages:

* ``sources``   typed table scans, catalog file readers, snapshot storage
* ``functions`` Column expressions and ranking helpers shared by the jobs
* ``operators`` DataFrame-to-DataFrame jobs (reports, search, recommendations,
  ingest, circulation, membership, change batches)
* ``plans``     ready-made jobs of ``(spark, data_folder)`` that read the stored
  tables and run the operators
* ``streaming`` Structured Streaming versions of the event-driven jobs
"""

__version__ = "0.1.0"
