"""Tests for atomic, retryable table commits and scratch directories."""

from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from techtide.sources.folders import Folder
from techtide.sources.scratch import materialize, scratch_folder, temporary_folder
from techtide.sources.table_group import TableGroup
from tests.comparison import rows

SCHEMAS = {"left": "id BIGINT", "right": "id BIGINT"}


@pytest.fixture
def group(spark, tmp_path) -> TableGroup:
    return TableGroup(spark, str(tmp_path), SCHEMAS)


def test_writes_become_visible_atomically_on_commit(spark, group):
    txn = group.begin()
    txn.append("left", spark.range(1))
    txn.replace("right", spark.range(2))
    pre_commit_snapshot = group.snapshot()
    txn.commit()
    assert [pre_commit_snapshot.read(table).count() for table in SCHEMAS] == [0, 0]
    assert [group.read(table).count() for table in SCHEMAS] == [1, 2]


def test_uncommitted_writes_are_not_visible(spark, group):
    group.begin().append("left", spark.range(5))
    txn = group.begin()
    txn.append("left", spark.range(1))
    txn.commit(batch_id=3)
    assert rows(group.read("left")) == [(0,)]
    assert group.snapshot().notes == {"batch_id": 3}


def test_empty_append_creates_no_commit(spark, group, tmp_path):
    txn = group.begin()
    assert txn.append("left", spark.range(0)) is None
    txn.commit()
    assert group.snapshot().version == 0
    assert list((tmp_path / "left").iterdir()) == []


def test_second_concurrent_commit_fails(spark, group):
    first_txn = group.begin()
    second_txn = group.begin()
    first_txn.replace("left", spark.range(1))
    second_txn.replace("left", spark.range(2))
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert rows(group.read("left")) == [(0,)]


def test_orphan_files_are_archived_after_commit_marker_write_fails(
    spark, group, tmp_path
):
    def append_row(table: str, row_id: int) -> None:
        txn = group.begin()
        txn.append(table, spark.range(row_id, row_id + 1, numPartitions=1))
        txn.commit()

    append_row("left", 1)
    with patch.object(Folder, "publish_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        append_row("left", 99)
    append_row("right", 2)
    append_row("left", 3)
    assert rows(group.read("left")) == [(1,), (3,)]
    assert rows(spark.read.parquet(f"{tmp_path}/left")) == [(1, 1), (3, 3)]
    assert len(list(tmp_path.glob("left/_replaced/*/batch=2/*.parquet"))) == 1


@pytest.mark.parametrize("commits", [0, 1, 2, 3, 4, 17_280])
def test_latest_version_lookup_uses_few_existence_checks(group, tmp_path, commits):
    (tmp_path / "_commits").mkdir()
    for version in range(1, commits + 1):
        (tmp_path / f"_commits/{version}.json").write_text("{}")
    with patch.object(
        group.markers, "contains", wraps=group.markers.contains
    ) as contains_spy:
        assert group.version() == commits
    assert contains_spy.call_count <= 32


def test_discard_preserves_preexisting_paths(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    Folder(spark, str(tmp_path)).discard("precious")
    assert (tmp_path / "precious").exists()


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        local_path = Path(folder.removeprefix("file:"))
        assert materialize(spark.range(3), folder).count() == 3
        assert local_path.exists()
    assert not local_path.exists()


def mock_cluster_session(conf: dict) -> Mock:
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=conf, sparkContext=spark_context)


def test_scratch_folder_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "topic").startswith("hdfs:///shared/topic-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_cluster_session({}), "topic")
