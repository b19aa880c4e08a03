"""Session settings and the shared work folder used for checkpoints and sinks."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC for any displayed time, adaptive
# execution so small join sides are broadcast only once their runtime size is
# known, and skew handling for hot keys.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
}


# State store that keeps streaming state in RocksDB on local disk instead of the
# executor heap, for streams with many open keys.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[8]", shuffle_partitions: int | None = None,
                  app_name: str = "streamtally", extra: dict[str, str] | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """A session with the recommended settings; on a cluster pass the master URL.

    Without ``shuffle_partitions``, the cluster's own setting holds.

    ``rocksdb_state`` moves streaming state off the heap; like the shuffle
    partition count, the state store of a stream is fixed by its checkpoint
    at the first start.
    """
    if rocksdb_state:
        extra = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE, **(extra or {})}
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting another value while the block runs, for example while a stream starts."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    local folder is made and registered; on a cluster an absent setting is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamtally-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
