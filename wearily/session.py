"""SparkSession builder with defaults tuned for these jobs. Any other session works too."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The feeds are highly compressed, so small inputs can be expensive to process. These two
    # settings only matter for inputs that would otherwise be too small to use all cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single scoring job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Arguments and spark-submit settings override the defaults."""
    overrides = SparkConf().setAll(list((settings or {}).items()))
    if master:
        overrides.setMaster(master)
    # spark-submit settings are only available once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=overrides)
    submit_conf = SparkConf()
    defaults = {
        k: v for k, v in DEFAULT_SETTINGS.items() if not submit_conf.contains(k)
    }
    return (
        SparkSession.builder.config(map=defaults).config(conf=overrides).getOrCreate()
    )
