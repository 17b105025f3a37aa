"""Tests for shared storage and safe cleanup of scratch paths."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from payflow import storage


def make_mock_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_use_configured_checkpoint_dir(tmp_path):
    session = make_mock_session("yarn", {"spark.checkpoint.dir": f"{tmp_path}/"})
    assert storage.make_scratch_path(session, "days").startswith(f"{tmp_path}/days-")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.make_scratch_path(make_mock_session("yarn", {}), "days")


def test_deletes_only_paths_created_by_current_process(spark, tmp_path):
    owned_path = storage.make_unique_path(str(tmp_path), "own")
    storage.make_folder(spark, owned_path)
    (tmp_path / "foreign").mkdir()
    for path in (owned_path, str(tmp_path / "foreign"), str(tmp_path)):
        storage.discard(spark, path)
    assert storage.list_folder(spark, str(tmp_path)) == ["foreign"]


def test_scratch_space_deletes_only_files_created_in_scope(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_space(spark):
        inner_file, *_ = storage.materialize(spark.range(3)).inputFiles()
    assert not storage.exists(spark, inner_file)
    assert outer_df.count() == 3


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    storage.write_json_atomic(spark, path, {"winner": "é"})
    with pytest.raises(FileExistsError):
        storage.write_json_atomic(spark, path, {"winner": "other"})
    assert storage.read_json(spark, path) == {"winner": "é"}


def test_input_size_is_known_only_for_file_backed_dataframes(spark, tmp_path):
    path = str(tmp_path / "a folder")
    spark.range(1_000).write.parquet(path)
    assert storage.input_files_fit_in(spark.read.parquet(path), 1 << 20)
    assert not storage.input_files_fit_in(spark.read.parquet(path), 1_000)
    assert not storage.input_files_fit_in(spark.range(1), 1 << 20)
