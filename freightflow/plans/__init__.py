"""End-to-end jobs.

Each public function takes a session and ``data_dir``, the folder that holds
the input tables (``waybills``, ``waybills_compact``, ``gazetteer``,
``station_review``, ``extra_coords``) as ``<table>.parquet`` files, and
returns the job's result as a DataFrame.  A ``FreightTables`` may be passed
in place of the folder, for example ``FreightTables(spark, folder,
fmt="csv")`` for folders of headerless CSV exports; jobs given the same
instance share its materialised station dimension.  Jobs that also publish
files take an optional ``out_dir``; without it they only return the result.
"""
