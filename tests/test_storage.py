from pathlib import Path
from types import SimpleNamespace

import pytest

from costline.errors import MissingInputError
from costline.schemas import STRING, LONG, layout
from costline.sources.tables import InputTables
from costline.sources.versions import VersionedFolder
from costline.workspace import discarding_spools, run_folder, get_checkpoint_dir, spool
from tests.builders import make_df

ROW_SCHEMA = layout(month=STRING, value=LONG)


def rows(spark, *pairs):
    return make_df(
        spark, ROW_SCHEMA, [dict(zip(ROW_SCHEMA.names, pair)) for pair in pairs]
    )


def content(table):
    return sorted(tuple(row) for row in table.read().collect())


def test_part_is_not_visible_until_committed(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    uncommitted_path, committed_path = (
        folder.new_path(folder.latest(), "part") for _ in range(2)
    )
    for path in (uncommitted_path, committed_path):
        Path(path).mkdir()
    assert not folder.latest().parts
    folder.commit(folder.latest(), {"table": committed_path}, source="test")
    assert folder.latest().parts == {"table": committed_path}
    assert folder.latest().notes == {"source": "test"}
    assert folder.superseded_paths() == [uncommitted_path]


def test_commit_from_stale_version_fails(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    base_version = folder.latest()
    folder.commit(base_version, {}, writer="first")
    with pytest.raises(FileExistsError):
        folder.commit(base_version, {}, writer="second")
    assert folder.latest().notes == {"writer": "first"}


def test_missing_table_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw_telemetry"):
        InputTables(spark, str(tmp_path)).reports()


def test_run_folder_uses_configured_checkpoint_dir(spark):
    assert run_folder(spark, "test").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cleanup_removes_only_tables_spooled_in_its_scope(spark):
    existing_df = spool(spark.range(3))
    paths_before = set(Path(get_checkpoint_dir(spark)).glob("spool-*"))
    with discarding_spools():
        assert spool(existing_df).count() == 3
    assert set(Path(get_checkpoint_dir(spark)).glob("spool-*")) == paths_before
    assert existing_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
