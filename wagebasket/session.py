"""SparkSession factories with settings tuned for this project's jobs."""

from pyspark.sql import SparkSession

_SETTINGS = {
    # Let Spark delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def create_cluster_session() -> SparkSession:
    """Create a session that takes its master and resources from `spark-submit`."""
    return (
        SparkSession.builder.appName("wagebasket").config(map=_SETTINGS).getOrCreate()
    )


def create_local_session(
    cores: int, memory: str = "4g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local session with one shuffle partition per core and any `settings` overrides."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("wagebasket").master(f"local[{cores}]")
    spark = builder.config(
        map=_SETTINGS | local_settings | (settings or {})
    ).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
