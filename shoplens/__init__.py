"""shoplens: analytics and recommendation jobs for a mobile shop, written on PySpark.

The package turns raw app events, rating files, census-style records and
message or file streams into reports, feature vectors and trained models.
Every function takes and returns Spark DataFrames (or fitted ``pyspark.ml``
models), so Catalyst plans, prunes and pushes down the whole job.

Subpackages:

- ``sources``: readers and writers for the file formats the jobs consume.
- ``functions``: column expressions (line parsing, tokens, JSON checks).
- ``operators``: reusable relational building blocks (distributed ranking,
  top-k, hash splits, vector encoding).
- ``plans``: the domain jobs (event reports, recommenders, census features,
  classifiers, people summaries).
- ``streaming``: Structured Streaming jobs over files and message topics.
"""

__all__ = ["catalog", "session"]
