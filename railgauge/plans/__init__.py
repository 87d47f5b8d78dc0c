"""Named queries. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a read-only archive. Queries that write data use a new scratch copy in the shared
directory and return what they wrote. To persist tables, call the corresponding job in
`railgauge.jobs` or `railgauge.streaming` with your own warehouse, or use the CLI.
"""
