"""Named analyses over a folder of stored tables: each takes (spark, folder)
and returns a DataFrame.

- ``records``: decoding, file audits and windowed counts of postal records
  (``zip_records``, ``zip_lines``).
- ``progress``: stream health analytics over ``query_progress`` and
  ``stream_queries``.
- ``metrics``: relabelling reports over ``metric_samples`` and ``relabel_rules``.
- ``streams``: the analyses that read a stored table as a stream of landed files.
- ``*_sql``: DuckDB SQL stating the expected result of the analyses that SQL can express.
"""
