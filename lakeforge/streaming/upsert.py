"""A ``foreachBatch`` sink that keeps a keyed result table up to date in place.

Each micro-batch of an update-mode aggregation carries the new totals of the
keys it touched. The sink writes a new version of the table: the previous
version without those keys, plus the new rows. Versions are named by batch
id and committed with a marker, so a micro-batch replayed after a restart
rebuilds the same version from the same predecessor and nothing is counted
twice. Only the touched keys travel through the shuffle of the merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators.storage import CommitLog


class UpsertTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], columns: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.columns = list(columns)
        self.log = CommitLog(spark, f"{self.root}/_versions")

    def _versions(self) -> list[int]:
        return sorted(int(v) for v in self.log.records())

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def latest(self, schema: str) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self._path(versions[-1])).select(*self.columns)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        earlier = [v for v in self._versions() if v < batch_id]
        fresh = updates.select(*self.columns)
        if earlier:
            previous = self.spark.read.parquet(self._path(earlier[-1])).select(*self.columns)
            touched = fresh.select(*self.keys)
            cond = [previous[k].eqNullSafe(touched[k]) for k in self.keys]
            fresh = previous.join(touched, cond, "left_anti").unionByName(fresh)
        fresh.write.mode("overwrite").parquet(self._path(batch_id))
        self.log.commit(f"{batch_id:012d}", {"batch_id": batch_id})


def run_until_done(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ensure_scalable_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(key, default) == default:
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
