"""Tests for writing one file per text value to a mounted file system and to storage accessible only via Spark."""

import pytest

from farebox.plans.feed.jobs import download_feed_snapshots
from farebox.sinks.database import Database
from farebox.sinks.scratch import unique_suffix
from farebox.sinks.text_files import write_text_files

KEYS = ["feed", "part"]
EXPECTED_FILES = [
    ("feed=-1/part=00", 'a\n"ß\r\n"\n'.encode()),
    ("feed=2/part=01", b"b\n"),
]


@pytest.fixture
def texts(spark):
    return spark.createDataFrame(
        [(-1, "00", 'a\n"ß\r\n"'), (2, "01", "b")], [*KEYS, "value"]
    )


def read_output_files(root):
    return sorted(
        (path.parent.relative_to(root).as_posix(), path.read_bytes())
        for path in root.glob("*/*/part-*")
    )


def test_snapshot_download_writes_exactly_one_file_per_saved_part(
    spark, odd_dir, tmp_path
):
    outcomes_df = download_feed_snapshots(
        spark, odd_dir, Database(spark, "feeds", str(tmp_path))
    )
    files = [
        path for path in tmp_path.glob("snapshots/downloads/**/*") if path.is_file()
    ]
    assert len(files) == outcomes_df.filter("outcome = 'saved'").count() > 0


def test_write_text_files_is_idempotent(texts, tmp_path):
    root = tmp_path / "100% of feeds"
    for output_path in (str(root), f"file://{root}"):
        write_text_files(texts, output_path, KEYS)
        assert read_output_files(root) == EXPECTED_FILES


def test_writes_same_files_to_hadoop_file_system(spark, texts, tmp_path):
    mount_suffix = unique_suffix()
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.s{mount_suffix}.link./data", tmp_path.as_uri()
    )
    write_text_files(texts, f"viewfs://s{mount_suffix}/data/texts", KEYS)
    assert read_output_files(tmp_path / "texts") == EXPECTED_FILES
