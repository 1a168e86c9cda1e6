"""Test fixity audits on synthetic WARC files with injected corruption."""

import gzip
import hashlib
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from perkmill.llm.fixity import audit_replica, build_trees
from perkmill.llm.warc import hash_records
from perkmill.session import settings
from tests.llm.corpus import sort_rows, random_text, with_conflicting_columns
from tests.support import make_df, collect_sorted

RANGES = (1_000, 8_000, 64_000)
LEAF_SCHEMA = (
    "archive string, file_size bigint, offset bigint, length bigint, digest binary, "
    "target_uri string"
)


def uri(number):
    return f"https://site.invalid/{number}"


def record(number, payload=None):
    payload = (
        payload or random_text(number, number % 90).encode() + b"\xff\0\r\n\r\nWARC"
    )
    header = f"WARC/1.1\r\nWARC-Target-URI: {uri(number)}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


RECORDS = [
    record(number, b"long " * 60_000 if number == 150 else None)
    for number in range(200)
]
OFFSETS = list(accumulate(map(len, RECORDS), initial=0))
ARCHIVE_BYTES = b"".join(RECORDS)


def write_and_hash(spark, archive_dir, files):
    archive_dir.mkdir()
    for name, content in files.items():
        (archive_dir / name).parent.mkdir(exist_ok=True)
        (archive_dir / name).write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "70001"}):
        return hash_records(spark, str(archive_dir))


def build_replica_trees(spark, base_dir, **replicas):
    return [
        build_trees(write_and_hash(spark, base_dir / name, replicas[name]), RANGES)
        for name in replicas
    ]


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def test_reads_records_across_splits_and_in_gzip_files(spark, tmp_path):
    files = {
        "été 1+1%/a.warc": ARCHIVE_BYTES,
        "b.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    }
    records_df = write_and_hash(spark, tmp_path / "re plica", files)
    assert collect_sorted(records_df) == sorted(
        (
            name,
            len(content),
            OFFSETS[n],
            len(record_bytes),
            hashlib.sha256(record_bytes).digest(),
            uri(n),
        )
        for name, content in files.items()
        for n, record_bytes in enumerate(RECORDS)
    )


def test_audit_locates_each_corruption_type(spark, tmp_path):
    corruption_cases = {
        "same": ARCHIVE_BYTES,
        "bits": flip_bit(
            flip_bit(ARCHIVE_BYTES, OFFSETS[8] - 20), OFFSETS[150] + 200_000
        ),
        "mark": flip_bit(ARCHIVE_BYTES, OFFSETS[41]),
        "cut": ARCHIVE_BYTES[: OFFSETS[198] + 30],
        "gap": b"".join([*RECORDS[:197], RECORDS[198], record(199, b"rewritten")]),
        "grown": ARCHIVE_BYTES + record(200),
    }
    primary = dict.fromkeys([*corruption_cases, "lost"], ARCHIVE_BYTES) | {
        "z.gz": gzip.compress(ARCHIVE_BYTES, 1)
    }
    replica = corruption_cases | {
        "stray": b"no record at all",
        "z.gz": gzip.compress(ARCHIVE_BYTES, 9),
    }
    trees = build_replica_trees(spark, tmp_path, primary=primary, replica=replica)
    expected_record_findings = [
        *(("bits", "altered", 7), ("bits", "altered", 150)),
        *(("mark", "altered", 40), ("mark", "missing", 41)),
        *(("cut", "altered", 198), ("cut", "missing", 199)),
        *(("gap", "missing", 197), ("gap", "displaced", 198), ("gap", "altered", 199)),
    ]
    expected_archive_findings = {
        "same": "intact",
        "lost": "missing_archive",
        "stray": "unexpected_archive",
        "z.gz": "repacked",
    }
    findings = collect_sorted(audit_replica(*trees))
    assert [row[:5] for row in findings] == sort_rows(
        [
            *(
                (name, kind, OFFSETS[n], len(RECORDS[n]), uri(n))
                for name, kind, n in expected_record_findings
            ),
            ("grown", "unexpected", len(ARCHIVE_BYTES), len(record(200)), uri(200)),
            *(
                (name, kind, None, None, None)
                for name, kind in expected_archive_findings.items()
            ),
        ]
    )
    assert [row[0] for row in findings if row[5] == row[6]] == ["same"]


def make_nested_records():
    """Build records whose payloads contain the WARC marker or records nested up to two levels."""
    marker_record = record(301, b"the format opens with WARC/1.1 or WARC/1.WARC/1.0")
    container_record = record(302, b"".join([marker_record, *RECORDS[140:160]]))
    return [
        marker_record,
        RECORDS[1],
        container_record,
        RECORDS[2],
        record(303, container_record + container_record),
    ]


def test_warc_marker_in_payload_does_not_split_record(spark, tmp_path):
    records = make_nested_records()
    records_df = write_and_hash(
        spark, tmp_path / "[quoting]", {"a.warc": b"".join(records)}
    )
    offsets = accumulate(map(len, records), initial=0)
    record_numbers = (301, 1, 302, 2, 303)
    expected = list(zip(offsets, map(len, records), map(uri, record_numbers)))
    assert collect_sorted(records_df, "offset", "length", "target_uri") == expected


def test_long_headers_are_not_truncated(spark, tmp_path):
    paths = ["p" * size for size in (10, 4_030, 5_000, 200_000)]
    payload = b"\xff opens with WARC/1.1\r\nContent-Length: 1\r\n\r\nand goes on"
    records = [record(path, payload) for path in paths]
    records_df = write_and_hash(spark, tmp_path / "long", {"a.warc": b"".join(records)})
    offsets = accumulate(map(len, records), initial=0)
    expected = list(zip(offsets, map(len, records), map(uri, paths)))
    assert collect_sorted(records_df, "offset", "length", "target_uri") == expected


def test_corrupt_nested_payload_or_content_length_flags_only_affected_record(
    spark, tmp_path
):
    nested_archive = b"".join(make_nested_records())
    length_offset = ARCHIVE_BYTES.index(b"Length: 300000") + len("Length: ")
    primary = {"deep": nested_archive, "length": ARCHIVE_BYTES}
    replica = {
        "deep": flip_bit(nested_archive, len(nested_archive) - 999),
        "length": flip_bit(ARCHIVE_BYTES, length_offset + 2),
    }
    trees = build_replica_trees(spark, tmp_path, primary=primary, replica=replica)
    findings = collect_sorted(audit_replica(*trees), "archive", "finding", "target_uri")
    assert findings == [("deep", "altered", uri(303)), ("length", "altered", uri(150))]


def test_audit_reports_every_file_even_if_unreadable(spark, tmp_path):
    record_bytes = RECORDS[1]
    common_files = {"void": b"", "_hidden": RECORDS[2], "only mark": b"WARC/1."}
    primary = common_files | {
        "emptied": record_bytes,
        "filled": b"",
        "z.gz": gzip.compress(record_bytes),
    }
    replica = common_files | {
        "emptied": b"",
        "filled": record_bytes,
        "z.gz": b"not packed",
        "new/.part": record_bytes,
    }
    trees = build_replica_trees(spark, tmp_path, primary=primary, replica=replica)
    assert collect_sorted(audit_replica(*trees), "archive", "finding") == [
        ("_hidden", "unreadable_primary"),
        ("emptied", "unreadable"),
        ("filled", "unreadable_primary"),
        ("new/.part", "unreadable"),
        ("only mark", "intact"),
        ("void", "unreadable_primary"),
        ("z.gz", "unreadable"),
    ]


def test_audit_skips_matching_subtrees(spark):
    def make_leaves(changed_index):
        rows = [
            ("a", 9, 500 * n, 500, bytes([n == changed_index]), None)
            for n in range(300)
        ]
        return make_df(spark, LEAF_SCHEMA, rows)

    primary = build_trees(make_leaves(None), RANGES)
    replica = build_trees(make_leaves(201), RANGES)
    tampered_replica = replace(
        replica, records=replica.records.withColumn("digest", F.lit(b"other"))
    )
    assert collect_sorted(audit_replica(primary, tampered_replica), "offset") == [
        (100_000,),
        (100_500,),
    ]


def test_handles_duplicate_rows_and_null_fields(spark):
    baseline_rows = [("a", 20, 0, 10, b"x", None), ("b", None, 0, None, b"y", None)]
    dirty_rows = [
        *baseline_rows,
        baseline_rows[0],
        (None, 1, 0, 1, b"z", None),
        ("a", 20, None, 1, b"z", None),
    ]
    dirty_rows.append(("b", None, 5, None, None, None))
    trees = [
        build_trees(with_conflicting_columns(make_df(spark, LEAF_SCHEMA, rows)))
        for rows in (baseline_rows, dirty_rows)
    ]
    findings = collect_sorted(audit_replica(*trees), "archive", "finding", "offset")
    assert findings == [("a", "intact", None), ("b", "unexpected", 5)]


def test_handles_empty_directory_and_rejects_incompatible_ranges(spark, tmp_path):
    trees = build_trees(write_and_hash(spark, tmp_path / "empty", {}))
    assert collect_sorted(audit_replica(trees, trees)) == []
    with pytest.raises(ValueError, match="different ranges"):
        audit_replica(trees, replace(trees, range_bytes=RANGES))
    with pytest.raises(ValueError, match="multiple"):
        build_trees(trees.records, (10, 15))
