"""matchform: pre-match football feature tables on Apache Spark.

The package turns landed season feeds and archived season files into a
canonical match table, and a match table into one pre-match feature row per
fixture: each team's rolling form, home and away form, rest days and new-team
flags, computed only from matches before the kickoff.

Layout:

* ``functions``  column expressions (parsing, calendar, ids, outcomes)
* ``operators``  DataFrame -> DataFrame steps (history, windows, imputation, widening, checks, ordering)
* ``sources``    reading stored tables and landed documents; writing and publishing tables
* ``plans``      pipelines, and the jobs that run them over stored tables
* ``streaming``  incremental versions of the ingest and feature jobs
"""

__version__ = "0.1.0"
