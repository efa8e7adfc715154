"""Tests for reading files from disk. All content, including corrupt lines, is synthetic."""

import gzip
import random
from datetime import datetime

import pytest

from claimdock.entities import PROVIDER
from claimdock.errors import LandingError
from claimdock.functions.delimited import STANDARD_CSV, Dialect
from claimdock.session import settings
from claimdock.sources.archive import Archive
from claimdock.sources.dataset import SCHEMAS
from claimdock.sources.frames import create_local_df
from claimdock.sources.inbox import Inbox
from tests.brute_force import read_file
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.fixture
def read(spark, tmp_path):
    def read_bytes(content: bytes, dialect=STANDARD_CSV, name="p.csv") -> list[tuple]:
        (tmp_path / name).write_bytes(content)
        df = Inbox(spark, tmp_path, dialect).read_file("", name, PROVIDER)
        return [
            tuple(row)
            for row in df.select(*PROVIDER.columns, "reject_reason").collect()
        ]

    return read_bytes


def test_matches_columns_by_exact_name_using_first_occurrence(read):
    content = b'Specialty,Note,ProviderID,providername,ProviderID\n"a,""b""",x, P1 ,y,P2\n"",,,,'
    assert read(content) == [(" P1 ", None, 'a,"b"', None), (None, None, None, None)]


def test_invalid_records_report_first_reject_reason(read):
    lines = [
        b"ProviderID,Note",
        b'P"1,x',
        b"P1",
        b"P" * 21 + b",x",
        b"P1," + b"x" * 500,
        b"a\rb,x",
    ]
    reasons = [record[-1] for record in read(b"\n".join(lines))]
    assert reasons == ["bad_syntax", "field_count", "too_wide", None, "bad_syntax"]


def test_skips_blank_lines_and_treats_repeated_header_as_data(read):
    assert [row[0] for row in read(b"ProviderID\n\n  \nProviderID\n#1\n")] == [
        "ProviderID",
        "#1",
    ]


def test_handles_crlf_line_endings_and_byte_order_mark(read):
    content = (
        "\N{BYTE ORDER MARK}ProviderID,Specialty\r\nP1,LAB\r\n\r\nP2,\r\n".encode()
    )
    assert read(content) == [("P1", None, "LAB", None), ("P2", None, None, None)]


def test_reads_gzip_file_with_custom_dialect(read):
    content = gzip.compress(
        "'ProviderID'|ProviderName\nP1|'Zoë|O''Neil'\n".encode("latin-1")
    )
    dialect = Dialect(
        separator="|", quote="'", encoding="ISO-8859-1", quoted_header=True
    )
    assert read(content, dialect, "p.csv.gz") == [("P1", "Zoë|O'Neil", None, None)]


def test_skips_only_header_when_file_spans_partitions(spark, read):
    ids = [f"P{number:04}" for number in range(2000)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        records = read("\n".join(["ProviderID", *ids]).encode())
    assert sorted(record[0] for record in records) == ids


def test_read_folder_tags_rows_with_file_name_and_skips_subfolders(spark, tmp_path):
    files = {
        "a+b %41 [1].csv": "ProviderID\nP1",
        "other.csv": "Specialty,ProviderID\nLAB,P2",
        "parts.csv/part-0": "ProviderID\nP3",
        "parts.csv/part-1": "ProviderID\nP4",
        "old/hidden.csv": "ProviderID\nP5",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    df = Inbox(spark, tmp_path).read_folder("in/", PROVIDER)
    assert dict(df.select("provider_id", "file_name").collect()) == {
        "P1": "a+b %41 [1].csv",
        "P2": "other.csv",
        "P3": "parts.csv",
        "P4": "parts.csv",
    }


def test_rejects_part_files_with_different_headers(spark, tmp_path):
    (tmp_path / "p.csv").mkdir()
    (tmp_path / "p.csv/part-0").write_text("ProviderID,Specialty\nP1,LAB")
    (tmp_path / "p.csv/part-1").write_text("Specialty,ProviderID\nLAB,P2")
    with pytest.raises(LandingError, match="different headers"):
        Inbox(spark, tmp_path).read_file("", "p.csv", PROVIDER)


def test_read_folder_skips_only_header_of_each_file(spark, tmp_path):
    for name, text in {"a": "P1\nProviderID\nProviderID", "b": "\t", "c": ""}.items():
        (tmp_path / name).write_text(f"ProviderID\n{text}")
    actual = collect_sorted_tuples(
        Inbox(spark, tmp_path).read_folder("", PROVIDER), "file_name", "provider_id"
    )
    assert actual == [
        ("a", "P1"),
        ("a", "ProviderID"),
        ("a", "ProviderID"),
        ("b", "\t"),
    ]


def test_rejects_folder_with_data_file_spark_would_ignore(spark, tmp_path):
    for name, text in {
        "p.csv": "ProviderID\nP1",
        "_SUCCESS": "",
        ".q.csv.crc": "crc",
    }.items():
        (tmp_path / name).write_text(text)
    assert Inbox(spark, tmp_path).read_folder("", PROVIDER).count() == 1
    (tmp_path / "_q.csv").write_text("ProviderID\nP2")
    with pytest.raises(LandingError, match="_q.csv"):
        Inbox(spark, tmp_path).read_folder("", PROVIDER)


def test_missing_file_raises_landing_error(spark, tmp_path):
    with pytest.raises(LandingError, match="no file gone.csv"):
        Inbox(spark, tmp_path).read_file("in/", "gone.csv", PROVIDER)


@pytest.mark.parametrize(
    "header", ["ProviderID,Specialty", '#a.`b`,"c",ProviderID', "", "\t"]
)
def test_each_archived_line_is_restored_as_one_matching_record(spark, header):
    rng = random.Random(7)
    characters = 'aa,,,,"" \t\r\n#\\😀' + "".join(
        map(chr, [0, 1, 26, 0x85, 0x2028, 0xFEFF, 0xFFFF])
    )
    texts = ["".join(rng.choices(characters, k=rng.randrange(6))) for _ in range(4000)]
    file = {"file_id": 1, "folder_path": "in/", "file_name": "p", "header_text": header}
    lines = [{"file_id": 1, "line_text": text} for text in texts]
    archive = Archive(
        create_local_df(
            spark,
            [file | {"arrived_at": datetime(2025, 1, 1)}],
            SCHEMAS["landing_files"],
        ),
        create_local_df(spark, lines, SCHEMAS["landing_lines"]),
    )
    result_df = archive.read_file("in/", "p", PROVIDER)
    expected = [read_file(PROVIDER, header, [text]) for text in texts]
    assert result_df.filter("reject_reason IS NOT NULL").count() == expected.count(None)
    valid_df = result_df.filter("reject_reason IS NULL").select(*PROVIDER.columns)
    assert_same_rows(valid_df, sum(filter(None, expected), []))
