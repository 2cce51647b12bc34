"""Tests for WARC files and the Merkle tree audit of their replicas. All corruption is synthetic."""

import gzip
import io
import random
import re
import shutil
from itertools import accumulate

import pytest

from fragmentkit.functions.literals import create_literal_df
from fragmentkit.llm import fixity, warc
from fragmentkit.llm.fixity import (
    audit_replicas,
    build_merkle_forest,
    find_mismatched_nodes,
)
from fragmentkit.llm.kernels.warc_format import (
    gzip_member,
    build_resource_record,
    scan_records,
)
from fragmentkit.llm.warc import write_warc
from tests.comparing import assert_same_rows
from tests.llm.corpora import random_text, with_clashing_columns

DATE = "2024-01-01T00:00:00Z"
PAGE_SCHEMA = "page_id bigint, url string, html string"


def record(record_id: int, body: bytes | None = None) -> bytes:
    body = body or random_text(random.Random(record_id), 40).encode().ljust(400)
    return build_resource_record(
        str(record_id), f"http://example.org/{record_id:03}", body, DATE
    )


def flip_bit(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def write_replicas(base_dir, replicas: list[dict[str, list[bytes]]]) -> list[str]:
    for index, files in enumerate(replicas):
        for name, records in files.items():
            path = base_dir / f"copy {index}" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(b"".join(records))
    return [str(base_dir / f"copy {index}") for index in range(len(replicas))]


@pytest.mark.parametrize("gzipped", [False, True])
@pytest.mark.parametrize("step", [97, 1500, 10**9])
def test_range_scans_cover_file_once_and_flag_only_corrupt_records(gzipped, step):
    records = [gzip_member(record(n)) if gzipped else record(n) for n in range(12)]
    for corrupt_idx in (0, 5, 11):
        records[corrupt_idx] = flip_bit(
            records[corrupt_idx], len(records[corrupt_idx]) - 30
        )
    data = b"".join(records)
    offsets = list(accumulate(map(len, records), initial=0))
    starts = range(0, len(data), step)
    spans = [
        span
        for start in starts
        for span in scan_records(
            io.BytesIO(data), len(data), start, start + step, gzipped
        )
    ]
    expected = [(offsets[n], offsets[n + 1], n in (0, 5, 11)) for n in range(12)]
    assert [(span.offset, span.end, span.headers is None) for span in spans] == expected


def test_audit_locates_each_corruption_type(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 5000)
    monkeypatch.setattr(fixity, "RANGE_BITS", 11)
    valid = [record(n) for n in range(20)]
    size = len(valid[0])
    altered = record(7, b"forged".ljust(400))
    corrupt = flip_bit(valid[3], 500)
    names = [
        "same.warc",
        "deep/rot.warc",
        "forged.warc",
        "cut.warc",
        "lost.warc",
        "split.warc",
        "everywhere.warc",
    ]
    first, second, third = replicas = [
        {name: list(valid) for name in names} for _ in range(3)
    ]
    first["deep/rot.warc"][3], second["forged.warc"][7], third["cut.warc"] = (
        corrupt,
        altered,
        valid[:19],
    )
    first["split.warc"][7], third["split.warc"][7] = altered, record(
        7, b"other".ljust(400)
    )
    del second["lost.warc"]
    for replica in replicas:
        replica["everywhere.warc"][3] = corrupt

    report = audit_replicas(spark, write_replicas(tmp_path, replicas)).collect()
    expected = [
        (0, "deep/rot.warc", "unreadable", 3, 1),
        (1, "forged.warc", "altered", 7, 0),
    ]
    expected += [(2, "cut.warc", "missing", 19, 0)] + [
        (1, "lost.warc", "missing", n, 0) for n in range(20)
    ]
    expected += [(r, "split.warc", "disputed", 7, None) for r in range(3)]
    expected += [(r, "everywhere.warc", "unreadable", 3, None) for r in range(3)]
    findings = [row for row in report if row.verdict != "intact"]
    assert_same_rows(
        [
            (r.replica, r.file, r.verdict, r.offset // size, r.repair_from)
            for r in findings
        ],
        expected,
    )
    assert all(row.length == size and row.offset % size == 0 for row in findings)
    intact = [row for row in report if row.verdict == "intact"]
    assert len(intact) == 11 and len({(row.root, row.length) for row in intact}) == 1


def test_merkle_traversal_follows_only_mismatched_branch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BITS", 11)
    monkeypatch.setattr(fixity, "FAN_OUT_BITS", 3)
    valid = [record(n) for n in range(150)]
    corrupt = [*valid[:77], flip_bit(valid[77], 600), *valid[78:]]
    forest = build_merkle_forest(
        spark,
        write_replicas(
            tmp_path,
            [{"a.warc": records, "b.warc": valid} for records in (valid, corrupt)],
        ),
    )
    assert forest.roots.count() == 4
    assert [level.count() for level in find_mismatched_nodes(forest)] == [1, 1, 1, 1]


def test_edge_case_pages_round_trip(spark, tmp_path):
    nested_record = record(1).decode()
    rows = [
        (1, None, None),
        (None, "http://a/\r\nX: y", ""),
        (2, "http://é/", nested_record),
        (3, "u", "y" * 5_000_000),
    ]
    rows += [(4, "u", "twice")] * 2
    pages_df = with_clashing_columns(
        create_literal_df(spark, rows, PAGE_SCHEMA)
    ).coalesce(2)
    manifest = write_warc(pages_df, str(tmp_path / "a"), DATE).collect()
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "a"), DATE)

    remaining = b"".join(
        gzip.decompress((tmp_path / "a" / row.file).read_bytes()) for row in manifest
    )
    bodies = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        bodies.append(remaining[:length].decode())
        remaining = remaining[length + 4 :]
    assert sorted(bodies) == sorted(html or "" for _, _, html in rows)

    shutil.copytree(tmp_path / "a", tmp_path / "b")
    report_df = audit_replicas(spark, [str(tmp_path / "a"), f"file://{tmp_path}/b/"])
    expected_per_replica = [(row.file, "intact", row.bytes) for row in manifest]
    assert_same_rows(
        report_df.select("file", "verdict", "length"), expected_per_replica * 2
    )


def test_empty_input(spark, tmp_path):
    assert (
        write_warc(
            create_literal_df(spark, [], PAGE_SCHEMA), str(tmp_path / "a"), DATE
        ).collect()
        == []
    )
    assert audit_replicas(spark, [str(tmp_path / "a")] * 2).collect() == []
