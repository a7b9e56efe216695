from datetime import datetime
from itertools import cycle, product
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from shelfworks import Shop, SnapshotFolder
from shelfworks.sources import files, scratch
from shelfworks.sources.delimited import export_csv, load_csv, read_csv
from shelfworks.sources.snapshots import write_snapshot
from tests.builders import make_df
from tests.comparison import assert_rows_equal


def test_csv_round_trip_preserves_strings_and_timestamps(spark, shop_of, tmp_path):
    # Synthetic strings that exercise CSV parser edge cases.
    texts = [None, "", "NULL", "\\N", "#x", "﻿x", "\ta\t", "😀", " ", '\r\n"å' * 50_000]
    for length in (1, 2, 3, 4):
        texts += map("".join, product('",\n\r\\ a\0', repeat=length))
    timestamps = [None, datetime(2024, 3, 31, 2, 30, 0, 1), datetime.min, datetime.max]
    reviews = [
        (2**62 + index, None, text, -1, ts)
        for index, (text, ts) in enumerate(zip(texts, cycle(timestamps)))
    ]
    export_csv(
        shop_of(reviews=reviews + reviews[:9]).delivered("reviews"), tmp_path / "csv"
    )
    assert_rows_equal(load_csv(spark, tmp_path / "csv", "reviews"), reviews)


def test_read_csv_supports_custom_line_separator(spark, tmp_path):
    (tmp_path / "terms.csv").write_bytes(
        b'id,kind,name,description\r\n1,genre,"a\nb",\r\n'
    )
    assert_rows_equal(
        read_csv(spark, tmp_path, "catalog_terms", "\r\n"), [(1, "genre", "a\nb", None)]
    )


@pytest.mark.parametrize(
    "content", ["author_id,isbn\n1,2\n", "isbn,author_id\n1,many\n"]
)
def test_read_csv_fails_on_invalid_header_or_value(spark, tmp_path, content):
    (tmp_path / "links.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(spark, tmp_path, "book_authors").collect()


def test_interrupted_write_keeps_previous_snapshot_as_latest(spark, tmp_path):
    folder = SnapshotFolder(spark, tmp_path / "odd [name] {here}")
    with pytest.raises(FileNotFoundError):
        folder.latest()
    first_df = write_snapshot(spark.range(1), folder.path, "numbers")
    with pytest.raises(InterruptedError), folder.create() as snapshot:
        snapshot.write("numbers", spark.range(2))
        raise InterruptedError
    assert folder.latest().read("numbers").count() == 1

    write_snapshot(spark.range(3), folder.path, "numbers")
    assert [snapshot.number for snapshot in folder.complete()] == [0, 1]
    assert (first_df.count(), folder.latest().read("numbers").count()) == (1, 3)


def test_materialize_writes_to_checkpoint_folder(spark):
    checkpoint_folder = scratch.get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_folder in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_removes_only_intermediate_tables_created_in_context(spark):
    existing_df = scratch.materialize(spark.range(2))
    with scratch.cleaned_up(spark):
        intermediate_df = scratch.materialize(spark.range(3))
        output_df = write_snapshot(intermediate_df, None, "numbers")
    assert not files.exists(spark, intermediate_df.inputFiles()[0])
    assert (existing_df.count(), output_df.count()) == (2, 3)


def make_stub_session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_fallback_checkpoint_folder_applies_only_to_local_sessions():
    scratch.set_local_checkpoint_folder("/stand-in")
    assert scratch.get_checkpoint_folder(make_stub_session("local[2]")) == "/stand-in"
    assert (
        scratch.get_checkpoint_folder(
            make_stub_session("local", **{"spark.checkpoint.dir": "/set"})
        )
        == "/set"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_stub_session("yarn"))
    scratch.set_local_checkpoint_folder(None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_stub_session("local[2]"))


def test_shop_fills_defaults_and_rejects_unknown_tables_and_columns(spark):
    requests = make_df(spark, "seq int, isbn string", [(1, "a")])
    shop = Shop.from_frames(spark, move_requests=requests)
    assert_rows_equal(shop.table("move_requests"), [(1, None, None, "a", 1, None)])
    assert_rows_equal(shop.table("books"), [])
    with pytest.raises(ValueError, match="unknown table"):
        shop.replace(orders=requests)
    with pytest.raises(ValueError, match="no column seq"):
        Shop.from_frames(spark, book_terms=requests).table("book_terms")
