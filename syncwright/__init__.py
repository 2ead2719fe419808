"""syncwright: DataFrame operators and Spark jobs for keeping warehouse tables in step
with an operational case database, reconciling them, and reporting on the cases.

Subpackages:

* ``functions`` -- column expressions (text cleaning, numeric parsing, clock-hour arithmetic).
* ``operators`` -- DataFrame-to-DataFrame building blocks (joins, key diffs, slot packing, ...).
* ``sources``   -- reading case tables, the versioned warehouse, extract and snapshot sinks.
* ``plans``     -- the jobs: extracts, surveillance, audit reports, validation, sync, schema checks.
* ``streaming`` -- Structured Streaming versions of the change-feed jobs.
"""

__version__ = "0.1.0"
