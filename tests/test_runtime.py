from pathlib import Path
from types import SimpleNamespace

import pytest

from cloakroom.runtime.workspace import (
    materialize,
    create_temp_folder,
    shared_root,
    short_lived_folders,
    side_by_side,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scoped_temp_folders_are_deleted_on_context_exit(spark):
    def create_folder():
        return Path(create_temp_folder(spark, "test"))

    existing_folder = create_folder()
    with short_lived_folders():
        scoped_folders = [
            create_folder(),
            *side_by_side(spark, create_folder, create_folder),
        ]
        assert all(folder.exists() for folder in scoped_folders)
    assert not any(folder.exists() for folder in scoped_folders)
    assert existing_folder.exists()
    assert create_folder().exists()


def test_concurrent_action_exception_is_propagated(spark):
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, spark.range(3).count, lambda: 1 / 0)
