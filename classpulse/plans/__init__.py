"""Whole jobs over a warehouse folder of ``<table>.parquet`` tables.

Each public function takes ``(spark, base_dir, ...)``, reads the tables it
needs from ``base_dir`` and returns the job's result as a DataFrame.
Parameters have the defaults a daily run uses; cipher settings come from the
session (``classpulse.cipher.key`` / ``classpulse.cipher.iv``) when set.
"""
