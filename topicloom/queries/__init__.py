"""Predefined jobs on the encyclopedia tables. Each maps ``(spark, folder)`` to a DataFrame.

``folder`` contains the Parquet tables defined in ``sources.tables``. Jobs that write data also take
``output``, a dedicated directory for results and state. Rerunning with the same ``output`` either
overwrites the results or resumes the previous run. If it is omitted, the job uses a new directory
under ``spark.checkpoint.dir``.
"""
