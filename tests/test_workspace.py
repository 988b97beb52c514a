"""Tests for staging tables and the command-line interface."""

import pathlib
import types
from urllib.parse import urlsplit

import pytest

from tests.support import assert_rows, day
from transitloom import cli
from transitloom.jobs import JOBS
from transitloom.plans import counts_sql
from transitloom.workspace import (
    MAX_BROADCAST_ROWS,
    Output,
    get_shared_folder,
    stage,
    stage_lookups,
    staging_scope,
)


def folder_of(rows):
    return pathlib.Path(urlsplit(rows.inputFiles()[0]).path).parent


def test_staging_scope_removes_only_its_own_staged_tables(spark):
    outer_dir = folder_of(stage(spark.range(3)))
    with staging_scope(spark):
        scoped_dirs = list(
            map(folder_of, stage_lookups(spark.range(3), spark.range(4)))
        )
        output_dir = folder_of(Output(spark).write("numbers", spark.range(3)))
    assert all(
        folder.is_relative_to(urlsplit(get_shared_folder(spark)).path)
        for folder in [outer_dir, output_dir, *scoped_dirs]
    )
    assert [folder.exists() for folder in [outer_dir, output_dir, *scoped_dirs]] == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("rows", "broadcast"), [(100, True), (MAX_BROADCAST_ROWS + 1, False)]
)
def test_lookup_broadcast_depends_on_row_count_not_just_file_size(
    spark, capsys, rows, broadcast
):
    (lookup_df,) = stage_lookups(spark.range(rows).selectExpr("id * 0 AS id"))
    spark.range(10**9).join(lookup_df, "id", "left").explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast


def test_output_overwrites_own_table_but_not_unrelated_folder(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.write("numbers", spark.range(3))
    assert output.write("numbers", spark.range(2)).count() == 2
    (tmp_path / "notes").mkdir()
    with pytest.raises(FileExistsError):
        output.write("notes", spark.range(1))


def test_local_session_gets_default_shared_folder_without_changing_config():
    context = types.SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = types.SimpleNamespace(sparkContext=context, conf={})
    assert pathlib.Path(get_shared_folder(session)).is_dir()
    assert (
        get_shared_folder(session) == get_shared_folder(session) and session.conf == {}
    )


def test_cluster_session_requires_shared_folder():
    context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(types.SimpleNamespace(sparkContext=context, conf={}))


def test_every_job_has_a_subcommand_with_defaults():
    parser = cli.build_parser()
    for name in JOBS:
        assert parser.parse_args([name, "tables"]).job == name
    options = parser.parse_args(
        ["weather_upsert", "tables", "--no-overwrite", "--reload-from", "2023-06-01"]
    )
    assert (options.overwrite, options.reload_from) == (False, day("06-01"))


def test_cli_copies_slice_of_published_dataset(
    spark, built, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["apc_publish", built.folder, "--output", str(tmp_path)])
    assert "boardings" in capsys.readouterr().out
    filter_args = [
        "--first",
        "2023-09-30",
        "--last",
        "2023-10-06",
        "--routes",
        "018",
        "N 8/9",
    ]
    path_args = [
        "--published",
        str(tmp_path / "counts"),
        "--save",
        str(tmp_path / "rows"),
    ]
    cli.main(["apc_slice_copy", built.folder, *filter_args, *path_args])
    in_range = [
        row
        for row in built.sql(counts_sql.DISTINCT_RECORDS)
        if day("09-30") <= row.transit_date <= day("10-06")
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "rows")),
        [row for row in in_range if row.route_id in ("018", "N 8/9")],
    )
