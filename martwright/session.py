"""SparkSession setup tuned for these jobs. Query results do not depend on these settings."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, so fall back from whole-stage codegen for very wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job reuses more generated classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Unlike the default INT96, microsecond timestamps carry statistics that let predicate pushdown skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming queries keep every record id in state, which outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for each column expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the spark-submit value is used.

    Precedence, highest first: ``settings``, spark-submit options and cluster defaults, then ``SETTINGS``.
    """
    overrides = list((settings or {}).items())
    # spark-submit options are JVM system properties, so SparkConf cannot read them until the JVM is running.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for name, value in SETTINGS.items():
        conf.setIfMissing(name, value)
    builder = SparkSession.builder.config(conf=conf).appName("martwright")
    return (builder.master(master) if master else builder).getOrCreate()
