"""Jobs over the landed tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding ``doc_lines.parquet``, ``record_lines.parquet``,
``point_lines.parquet`` and ``point_sets.parquet``. Parameters have the defaults documented on
each job; the jobs in ``loads`` and ``merges`` also write tables under an output folder.
"""
