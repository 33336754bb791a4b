"""Session helpers: cluster settings and the shared folder."""

from __future__ import annotations

from dbcourier import fs
from dbcourier.session import CHECKPOINT_CONF, cluster_conf, new_run_dir, remove_run_dirs, shared_dir


def test_cluster_conf_sizes_shuffles_to_the_input():
    small, big = cluster_conf(10 * 1024 ** 3), cluster_conf(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert big["spark.sql.shuffle.partitions"] == "100000"
    assert big["spark.sql.adaptive.enabled"] == "true"
    assert "RocksDB" in big["spark.sql.streaming.stateStore.providerClass"]


def test_shared_dir_reads_the_session_setting(spark):
    folder = shared_dir(spark)
    assert folder == spark.conf.get(CHECKPOINT_CONF).rstrip("/")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(folder + "/x-")


def test_only_folders_of_this_process_are_removed(spark, monkeypatch):
    monkeypatch.setattr("dbcourier.session._run_dirs", [])
    mine, unused, other = new_run_dir(spark, "mine"), new_run_dir(spark, "unused"), f"{shared_dir(spark)}/mine-of-another-process"
    for path in (mine, other):
        spark.range(3).write.mode("overwrite").parquet(path)
    assert remove_run_dirs(spark) == 1 and remove_run_dirs(spark) == 0
    assert not fs.exists(spark, mine) and not fs.exists(spark, unused)
    assert spark.read.parquet(other).count() == 3
