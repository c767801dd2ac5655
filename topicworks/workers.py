"""Make this package importable by a Spark session's Python workers."""

from pathlib import Path

from pyspark.sql import SparkSession


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Set the workers' `PYTHONPATH` to this package's parent directory, unless already set.

    Workers must be able to access the driver's path, as with a local checkout. On a cluster,
    install the package or use `--py-files`.
    """
    spark.sparkContext.environment.setdefault(
        "PYTHONPATH", str(Path(__file__).parents[1])
    )
