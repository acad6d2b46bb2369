"""The catalog's batch jobs.

Each job takes a SparkSession and the directory containing the catalog's tables, and returns a DataFrame. Jobs that
write output also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
