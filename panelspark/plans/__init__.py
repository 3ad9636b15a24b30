"""Credit jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output take an ``output_dir``, and most also take a ``run_id``. By default they
write to a new directory under ``spark.checkpoint.dir``. Streaming jobs stop after processing all
available data, unless given a trigger ``interval`` such as ``"5 minutes"``.

Jobs that can be expressed in SQL have a ``.sql`` file of the same name next to their module; see
:mod:`panelspark.plans.statements`.
"""
