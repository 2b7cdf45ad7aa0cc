"""tallygraph: word statistics and link-graph ranking as Spark DataFrame jobs.

The package is organised by role:

* ``functions``  column expressions and vectorised helpers (tokens, page ids, XML links)
* ``sources``    readers for the input tables and text files, and the text sinks
* ``operators``  DataFrame-to-DataFrame building blocks (counting, link extraction, ranking)
* ``plans``      complete queries over a folder of input tables, and the file-to-file jobs
* ``streaming``  Structured Streaming and incremental (upsert) versions of the counting jobs
"""

__version__ = "0.3.0"
