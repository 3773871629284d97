"""repolens: version-control history analytics on Spark.

The library loads exported commit logs and patches from many repositories into
three stored tables (registry, commits, changes) and answers author,
repository, productivity, language, team and collaboration questions over all
of them at once, as lazy DataFrame plans.

Layout:

* ``repolens.sources``   - declared schemas and readers for stored tables and raw exports
* ``repolens.functions`` - column expressions shared by the operators (days, words, taxonomies, scaling)
* ``repolens.operators`` - DataFrame -> DataFrame analytics
* ``repolens.plans``     - whole jobs that write: loading, registration, compaction, deletion, export, team requests
* ``repolens.streaming`` - Structured Streaming versions of the load and the live counters
"""

__version__ = "0.1.0"
