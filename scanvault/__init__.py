"""scanvault: Spark jobs for cataloguing, reconciling, validating and packaging a
medical-imaging (DICOM) archive.

The archive is a strict hierarchy patient -> study -> series -> instance. The first
three levels are catalog tables; instances are files in a download tree. Every job is
a DataFrame plan over those tables, so it scales out with the cluster:

- ``functions``: column expressions (DICOM date/time parsing, path building, names).
- ``sources``: table readers and writers (Parquet catalog versions, CSV extracts,
  image files).
- ``operators``: DataFrame -> DataFrame building blocks (feeds, joins, reports,
  upserts, validation, archives, layouts, transfers).
- ``plans``: runnable jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
