import pyarrow.parquet as pq
import pytest

from shelfworks import SnapshotFolder
from shelfworks.cli import build_parser, main
from shelfworks.definitions import find_jobs
from shelfworks.streaming.results import StreamResults
from shelfworks.streaming.stock import STOCK
from tests.builders import write_inbox_file, write_folder
from tests.comparison import assert_rows_equal
from tests.golden import CLOSING_STOCK, GOLDEN_TABLES


@pytest.fixture(scope="module")
def golden_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("golden"), **GOLDEN_TABLES)


@pytest.fixture
def command(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in find_jobs())


def test_job_accepts_parameters_as_cli_options(
    spark, command, golden_dir, tmp_path, capsys
):
    assert (
        command(
            "leading_author_lines", golden_dir, "--as-of", "2030-01-01", "--lines", 1
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "50 år" in stdout
    assert "Bo Ek" not in stdout
    command(
        "list_table", golden_dir, "--table", "stores", "--save", tmp_path / "stores"
    )
    assert spark.read.parquet(str(tmp_path / "stores")).count() == 3


def test_stream_processes_inbox_files(spark, command, golden_dir, tmp_path):
    inbox = tmp_path / "inbox"
    output = tmp_path / "out"
    write_inbox_file(inbox, "move_requests", GOLDEN_TABLES["move_requests"])
    assert (
        command("stream", golden_dir, "transfers", "--inbox", inbox, "--output", output)
        == 0
    )
    assert_rows_equal(
        StreamResults.in_folder(spark, output).current(STOCK), CLOSING_STOCK
    )


def test_csv_export_and_load_round_trip(spark, command, golden_dir, tmp_path):
    table_args = ["--table", "stores_inventory"]
    command("export_csv", golden_dir, *table_args, "--output", tmp_path / "csv")
    command("load_csv", tmp_path / "csv", *table_args, "--output", tmp_path / "out")
    loaded_df = (
        SnapshotFolder(spark, tmp_path / "out").latest().read("stores_inventory")
    )
    assert_rows_equal(loaded_df, GOLDEN_TABLES["stores_inventory"])
