"""Named jobs and queries over stored tables.

Each is a function ``(spark, data_dir, ...)`` that returns a DataFrame. Jobs that write also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql`` directory
has plain SQL equivalents of the queries, and the tests check that both return the same results.
"""
