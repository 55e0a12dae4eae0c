import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException

from ranksmith.errors import OutputExistsError
from ranksmith.llm.queries import archived_pages
from ranksmith.llm.queries_sql import ARCHIVE_RECORDS_SQL
from ranksmith.llm.warc import read_warc, write_warc
from ranksmith.llm.warc_records import build_page_member, read_records
from tests.llm.support import (
    assert_matches_sql,
    collect_records,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, frame

PAGES_SCHEMA = "page_id bigint, url string, html string"


def build_warc_member(page_id, payload):
    return build_page_member(
        {"page_id": page_id, "url": "u", "payload": payload, "original": None},
        "2020-01-01T00:00:00Z",
    )


def test_edge_case_pages_round_trip_exactly(spark, tmp_path, large_scale_plans):
    delimiter_payload = "é\0\r\n\r\nWARC/1.1\r\n\r\n"
    large_payload = "long " * 3_500_000
    random_payloads = [
        random.Random(seed).randbytes(1_200_000).hex() for seed in range(2)
    ]
    rows = [
        (1, "http://a.test/x y\r\nZ: 1", delimiter_payload),
        (None, None, delimiter_payload),
        (2, "u", None),
        (3, "u", ""),
    ]
    rows += [
        *[(4, "u", "twice")] * 2,
        (5, "u", large_payload),
        (6, "u", random_payloads[0]),
        (7, "u", random_payloads[1]),
    ]
    rows += [(page_id, "u", "hot") for page_id in range(10, 40)]
    folder = tmp_path / "an archive"
    write_warc(
        add_conflicting_columns(frame(spark, PAGES_SCHEMA, rows), "payload", "first"),
        str(folder),
        archive_bytes=1,
    )

    revisit_targets = {None: 1, 3: 2} | dict.fromkeys(range(11, 40), 10)
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_payload = (
            ("revisit", None) if page_id in revisit_targets else ("response", payload)
        )
        expected.append(
            (
                page_id,
                *type_and_payload,
                len(payload),
                digest,
                revisit_targets.get(page_id),
            )
        )
    for streamed in (False, True):
        records_df = read_warc(spark, str(folder), strict=True, streamed=streamed)
        records = collect_records(records_df.filter("record_type != 'metadata'"))
        columns = [
            "page_id",
            "record_type",
            "payload",
            "payload_bytes",
            "payload_digest",
            "refers_to",
        ]
        assert_same_rows(
            [tuple(row[name] for name in columns) for row in records], expected
        )

    by_id = {row["page_id"]: row for row in records}
    assert (
        by_id[1]["url"] == "http://a.test/x%20y%0D%0AZ:%201"
        and by_id[None]["url"] is None
    )
    assert by_id[11]["refers_to_record"] == by_id[10]["record_id"]
    for row in records:
        content = (folder / row["archive"].rpartition("/")[2]).read_bytes()
        assert gzip.decompress(content[row["offset"] :][: row["length"]]).startswith(
            b"WARC/1.1\r\n"
        )
    assert not any(
        gzip.decompress(archive.read_bytes())[-4:].strip()
        for archive in folder.glob("*.warc.gz")
    )


def test_small_payloads_are_not_deduplicated_and_archives_are_not_overwritten(
    spark, tmp_path
):
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    write_warc(pages, str(tmp_path / "out"), min_revisit_bytes=3)
    result = read_warc(spark, str(tmp_path / "out")).select("page_id", "refers_to")
    assert_same_rows(result, [(1, None), (2, None), (3, None), (4, 3)])
    with pytest.raises(OutputExistsError):
        write_warc(pages, str(tmp_path / "out"))


def test_corrupt_records_are_reported_without_losing_valid_records(spark, tmp_path):
    # These records are corrupted on purpose.
    def build_corrupt_member(old, new, masked_header=b""):
        record = gzip.decompress(build_warc_member(0, b"payload")).replace(old, new)
        return gzip.compress(
            record.replace(masked_header, b"X") if masked_header else record
        )

    valid_member = build_warc_member(1, random.Random(1).randbytes(100_000))
    corrupt_members = {
        "the block digest does not match": build_corrupt_member(
            b"\npayload", b"\npayloaf"
        ),
        "the payload digest does not match": build_corrupt_member(
            b"\npayload", b"\npayloaf", masked_header=b"WARC-Block-Digest"
        ),
        "the content length does not frame the block": build_corrupt_member(
            b"\npayload", b"\npay"
        ),
        "not a WARC record": gzip.compress(b"hello"),
        "broken gzip member": valid_member[:50_000] + b"?" + valid_member[50_001:],
    }
    content = valid_member.join([*corrupt_members.values(), valid_member[:-5]])
    errors = [
        row.get("problem", "none").partition(":")[0]
        for row in read_records(io.BytesIO(content))
    ]
    assert errors == [
        *(message for error in corrupt_members for message in (error, "none")),
        "broken gzip member",
    ]
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(SparkRuntimeException, match="block digest"):
        read_warc(spark, str(tmp_path), strict=True).count()


def test_reads_record_from_third_party_writer():
    headers = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://a.test/\r\nContent-Length: 2\r\n"
    digest = b"WARC-Block-Digest: SHA-256:" + hashlib.sha256(b"hi").hexdigest().encode()
    (row,) = read_records(
        io.BytesIO(gzip.compress(headers + digest + b"\r\n\r\nhi\r\n\r\n"))
    )
    assert (row["record_type"], row["url"], row["payload"]) == (
        "resource",
        "http://a.test/",
        b"hi",
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(frame(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).count() == 0


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        archived_pages(spark, corpus_dir), corpus_dir, ARCHIVE_RECORDS_SQL
    )
