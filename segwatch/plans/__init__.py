"""Named jobs: each reads the archived tables under a base folder and returns a DataFrame.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds
``radar_messages.parquet``, ``result_messages.parquet`` and ``fine_bands.parquet``.
"""
