from types import SimpleNamespace

import pytest

from barmill import runtime
from barmill.sources.storage import StoragePath


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_is_read_from_cluster_config():
    session = make_fake_session(
        "yarn", {runtime.SHARED_FOLDER_SETTING: "hdfs:///shared"}
    )
    assert runtime.get_shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.get_shared_folder(make_fake_session(master, {}))


def test_local_session_reuses_default_shared_folder(spark, tmp_path, monkeypatch):
    context = spark.sparkContext
    monkeypatch.setattr(context, "getCheckpointDir", lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.local.dir": str(tmp_path)}
    )
    assert runtime.get_shared_folder(session) == runtime.get_shared_folder(session)
    assert [folder.name for folder in tmp_path.iterdir()] == [
        f"barmill-{context.applicationId}"
    ]


def test_existing_folder_is_rejected_as_temp_folder_or_move_target(spark, tmp_path):
    existing_path = StoragePath(spark, str(tmp_path))
    with pytest.raises(OSError):
        existing_path.make_temporary_folder()
    with pytest.raises(OSError):
        StoragePath(spark, runtime.create_scratch_folder(spark)).move_to(existing_path)


def test_nested_cache_context_unpersists_only_on_outer_exit(spark):
    df = spark.range(3)
    with runtime.cached(df):
        with runtime.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_session_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with pytest.raises(ZeroDivisionError), runtime.session_settings(spark, overrides):
        assert runtime.get_shuffle_partitions(spark) == 3
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_checkpoint_with_shuffle_cleanup_keeps_source_usable(spark):
    original_conf = spark.conf.getAll
    counts_df = spark.range(100).selectExpr("id % 2 AS key").groupBy("key").count()
    checkpointed_df = runtime.checkpoint(counts_df, free_shuffles=True)
    assert spark.conf.getAll == original_conf
    for df in (checkpointed_df, checkpointed_df, counts_df, counts_df):
        assert sorted(df.collect()) == [(0, 50), (1, 50)]
