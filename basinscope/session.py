"""SparkSession setup tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column takes longer than query planning for the wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their stages, so cache the generated code across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

TUNING_DEFAULTS = {
    # A response body can exceed 1 MB; the default of 4,096 rows per batch would use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Response bodies and series histories compress 20x, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Each shuffled row holds a year or a full series history and is exploded after the shuffle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A task sees far more (series, year) keys than fit in the first-level hash map, so it only adds lookup overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Concurrent writers avoid a sort before writing the accepted, rejected and refused partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit.

    `TUNING_DEFAULTS` applies only to keys not already set by `settings` or the cluster configuration.
    """
    builder = SparkSession.builder.appName("basinscope").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
