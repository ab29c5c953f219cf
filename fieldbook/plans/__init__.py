"""The analysis jobs, one function per query, each taking ``(spark, base_dir)``.

``base_dir`` is a folder of Parquet tables named after the inputs
(``plays.parquet``, ``pitch_events.parquet`` and so on).
"""
