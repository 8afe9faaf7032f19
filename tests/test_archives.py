"""Tests for archive extraction and for full and incremental ingestion."""

import gzip
import hashlib
import io
import tarfile
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stationml.plans.ingest import ArchiveLoader, ingest_archives
from stationml.sources import archives
from stationml.sources.archives import extract_archives
from tests import brute_force
from tests.building import (
    SimulatedCrash,
    archive_bytes,
    csv_bytes,
    stop,
    make_weather_reports,
    write_files,
)
from tests.comparing import assert_same_rows, index_by, to_records

FIRST = csv_bytes(make_weather_reports(4, seed=1))
SECOND = csv_bytes(make_weather_reports(300, seed=2))
VALID_ARCHIVE = archive_bytes([("a.csv", FIRST), ("b.csv", SECOND)])
PLAIN_TAR = archive_bytes([("a.csv", FIRST), ("b.csv", SECOND)], compressed=False)

# The corruption in these archives is synthetic.
CORRUPT_ARCHIVES = {
    "empty.tar.gz": b"",
    "text.tar.gz": b"no archive at all",
    "not-zipped.tar": PLAIN_TAR,
    "not-tar.tar.gz": gzip.compress(SECOND),
    "cut-in-half.tar.gz": VALID_ARCHIVE[: len(VALID_ARCHIVE) // 2],
    "cut-in-trailer.tar.gz": VALID_ARCHIVE[:-3],
    "wrong-checksum.tar.gz": VALID_ARCHIVE[:-8] + bytes(4) + VALID_ARCHIVE[-4:],
    "tar-cut-in-member.tar.gz": gzip.compress(PLAIN_TAR[:5_000]),
    "tar-cut-between-members.tar.gz": gzip.compress(
        PLAIN_TAR[: PLAIN_TAR.index(b"b.csv")]
    ),
}


def read_files_recursively(root_dir):
    paths = (path for path in Path(root_dir).rglob("*") if path.is_file())
    return {str(path.relative_to(root_dir)): path.read_bytes() for path in paths}


@pytest.fixture(scope="module")
def uploaded_members(sample_dir):
    """Map each uploaded archive's name to its (path, content) pairs, or None if it is corrupt."""
    members_by_archive = {}
    for upload in pq.read_table(f"{sample_dir}/station_archives.parquet").to_pylist():
        try:
            with tarfile.open(
                fileobj=io.BytesIO(gzip.decompress(upload["archive_bytes"]))
            ) as tar:
                files = [
                    (member.name, tar.extractfile(member).read())
                    for member in tar
                    if member.isfile()
                ]
        except (OSError, EOFError, zlib.error, tarfile.TarError):
            files = None
        members_by_archive[upload["archive_name"]] = files
    return members_by_archive


def parse_member_reports(members_by_archive):
    return [
        report
        for name, files in members_by_archive.items()
        for path, content in files or ()
        for report in brute_force.parse_csv_reports(
            path, content, archive_name=name, member_path=path
        )
    ]


def test_extraction_writes_only_regular_files_and_blocks_path_traversal(
    spark, tmp_path
):
    gzipped_csv = gzip.compress(FIRST)
    members = [
        ("été 24", None),
        ("été 24/a.csv.gz", gzipped_csv),
        ("./twice.txt", b"first"),
        ("twice.txt", b"last"),
        ("empty", b""),
        ("link", "twice.txt"),
        ("../escape.txt", b"x"),
        (f"{tmp_path}/absolute.txt", b"x"),
        ("both", b"a file"),
        ("both/inner", b"and a folder"),
    ]
    uploads = {
        "odd.tar.gz": archive_bytes(members),
        "other.tar.gz": archive_bytes(members[2:3]),
    }
    input_dir = write_files(tmp_path / "in", uploads | CORRUPT_ARCHIVES)
    output_dir = tmp_path / "out"
    expected_files = {
        ("odd.tar.gz", "été 24/a.csv.gz"): gzipped_csv,
        ("odd.tar.gz", "twice.txt"): b"last",
        ("odd.tar.gz", "empty"): b"",
        ("odd.tar.gz", "both/inner"): b"and a folder",
        ("other.tar.gz", "./twice.txt"): b"first",
    }
    expected_manifest = {
        (*path_parts, "ok", len(content), hashlib.sha256(content).hexdigest())
        for path_parts, content in expected_files.items()
    } | {(name, "", "damaged", None, None) for name in CORRUPT_ARCHIVES}
    for _ in range(2):
        rows = extract_archives(spark, input_dir, str(output_dir)).collect()
        assert (
            len(rows) == len(expected_manifest)
            and set(map(tuple, rows)) == expected_manifest
        )
        assert read_files_recursively(output_dir) == {
            str(Path(*path_parts)): data for path_parts, data in expected_files.items()
        }
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "out"]


def test_ingest_loads_csv_members_and_records_corrupt_archives(spark, tmp_path):
    members = [
        ("a.csv", FIRST),
        ("a.csv", FIRST),
        ("deep/b.csv.gz", gzip.compress(SECOND)),
        ("cut-off.csv.gz", gzip.compress(SECOND)[:-50]),
        ("notes.txt", FIRST),
        ("last.csv", FIRST),
    ]
    uploads = {
        "good.tgz": archive_bytes(members),
        "_SUCCESS": b"",
        ".uploading.tmp": VALID_ARCHIVE,
    }
    input_dir = write_files(tmp_path / "in", uploads | CORRUPT_ARCHIVES)
    for _ in range(2):
        ingested_df = ingest_archives(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(ingested_df, parse_member_reports({"good.tgz": members}))
    assert (
        index_by(pq.read_table(tmp_path / "out" / "damaged"), "archive_name").keys()
        == CORRUPT_ARCHIVES.keys()
    )


def test_crash_before_ledger_commit_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    input_dir = write_files(
        tmp_path / "in", {"one.tar.gz": archive_bytes([("a.csv", FIRST)])}
    )
    loader = ArchiveLoader(spark, str(tmp_path / "out"))
    loader.load_new(input_dir, "first")

    # A processed archive is never reread, so corrupting it has no effect.
    write_files(
        tmp_path / "in", {"one.tar.gz": b"spoiled", "two.tar.gz": VALID_ARCHIVE}
    )
    monkeypatch.setattr(loader.ledger, "replace", stop)
    with pytest.raises(SimulatedCrash):
        loader.load_new(input_dir, "stopped")
    assert loader.clean_rows().count() == 4

    loader = ArchiveLoader(spark, str(tmp_path / "out"))
    for run_id in ("second", "third"):
        loader.load_new(input_dir, run_id)
    assert sorted(tuple(row.values()) for row in to_records(loader.ledger.read())) == [
        ("one.tar.gz", "first", "ok", 4, 4),
        ("two.tar.gz", "second", "ok", 304, 304),
    ]
    assert loader.clean_rows().count() == 308
