import gzip
import io
import re

import pytest

from yearcast.llm import warc
from yearcast.llm.files import create


def archive(n=6):
    """Records with made-up payloads, and where each starts."""
    made = [warc.record("response", f"urn:record:{i}", f"http://a.org/{i}", "2024-01-01T00:00:00Z", f"page {i} ".encode() * 500 * i) for i in range(n)]
    return made, [sum(map(len, made[:i])) for i in range(n + 1)]


def read(raw):
    return [(start, end, gap is None, head.get("warc-record-id")) for start, end, gap, head, _ in warc.salvaged(io.BufferedReader(io.BytesIO(raw)))]


def test_records_after_damage_are_recovered():
    """Archives damaged on purpose in the middle, at the end, and by bytes between records."""
    made, at = archive()
    raw = b"".join(made)
    name = lambda i: f"<urn:record:{i}>"
    assert read(raw) == [(at[i], at[i + 1], True, name(i)) for i in range(6)]
    broken = bytearray(raw)
    broken[at[2] + 60] ^= 255
    assert [x for x in read(bytes(broken))] == [(at[i], at[i + 1], i != 2, None if i == 2 else name(i)) for i in range(6)]
    cut = read(raw[:-5])
    assert cut[:5] == read(raw)[:5] and cut[5][2] is False
    between = read(made[0] + b"\x1f\x8b\x08 noise " + made[1])
    assert [x[2] for x in between] == [True, False, True] and between[1][1] - between[1][0] == 10
    assert read(b"") == [] and read(b"only noise") == [(0, 10, False, None)]


def test_uncompressed_records_and_wrong_lengths():
    made, _ = archive(4)
    plain = [warc._member(io.BufferedReader(io.BytesIO(m)), 0)[0] for m in made]
    assert [x[2:] for x in read(b"".join(plain))] == [(True, f"<urn:record:{i}>") for i in range(4)]
    wrong = plain[1].replace(b"\r\nContent-Length: ", b"\r\nContent-Length: 9", 1)
    found = read(plain[0] + wrong + plain[2] + plain[3])
    assert [x[3] for x in found if x[2]] == [f"<urn:record:{i}>" for i in (0, 2, 3)]


def test_record_directly_behind_a_cut_one():
    """Uncompressed archives in which a record was cut on purpose, in its payload or its head."""
    made, _ = archive(4)
    plain = [warc._member(io.BufferedReader(io.BytesIO(m)), 0)[0] for m in made]
    name = lambda i: f"<urn:record:{i}>"
    body = plain[1].index(b"\r\n\r\n")
    for cut in (len(plain[1]) // 2, len(plain[1]) - 4, body - 30, 40, 12):
        first, second = len(plain[0]), len(plain[0]) + cut
        third = second + len(plain[2])
        found = read(plain[0] + plain[1][:cut] + plain[2] + plain[3])
        assert found == [(0, first, True, name(0)), (first, second, False, None), (second, third, True, name(2)), (third, third + len(plain[3]), True, name(3))]


def test_pages_round_trip(spark, folder):
    rows = [(1, "http://a.org/ x", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", ""), (5, "u", "ü" * 70_000), (2, None, "<p>same</p>"), (None, "u", "<p>same</p>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    found = warc.records(warc.archived(pages, folder)).collect()
    assert all(r["gap"] is None for r in found)
    got = sorted((r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in found)
    first = {1: 2, 3: 4}
    wanted = sorted(
        (f"urn:record:{i or ''}", "revisit" if i in first else "response", f"urn:record:{first[i]}" if i in first else None, len((h or "").encode()), warc.digest((h or "").encode()))
        for i, _, h in rows
    )
    assert got == wanted
    assert warc.records(warc.archived(pages.limit(0), folder)).collect() == []


def test_every_payload_of_a_repeated_id_is_stored(spark, folder):
    rows = [(1, "<p>only here</p>"), (1, "<p>copied</p>"), (2, "<p>copied</p>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' as url")
    found = warc.records(warc.archived(pages, folder)).collect()
    assert sorted((r["record_id"], r["record_type"], r["payload_digest"]) for r in found) == sorted(
        (f"urn:record:{i}", kind, warc.digest(html.encode())) for (i, html), kind in zip(rows, ("response", "revisit", "response"))
    )


def test_gaps_are_reported_by_the_reader(spark, folder):
    made, at = archive(3)
    path, out = create(folder, ".warc.gz")
    with out:
        out.write(made[0] + b"made-up noise" + made[1] + made[2])
    found = warc.records(spark.createDataFrame([(path,)], "path string")).orderBy("start").collect()
    assert [r["gap"] is None for r in found] == [True, False, True, True]
    assert found[1]["end"] - found[1]["start"] == 13


@pytest.mark.parametrize("digits", [14, 25, 5_000])
@pytest.mark.parametrize("packed", [False, True])
def test_records_behind_an_absurd_length_are_recovered(digits, packed):
    """Made-up damage: the second of three records states a length of many digits."""
    plain = [gzip.decompress(warc.record("response", f"urn:record:{i}", "http://a/", "2026-01-05T00:00:00Z", b"x" * 50)) for i in range(3)]
    plain[1] = re.sub(rb"(?m)^Content-Length: \d+", b"Content-Length: " + b"9" * digits, plain[1], count=1)
    archive = b"".join(map(gzip.compress, plain) if packed else plain)
    found = list(warc.salvaged(io.BufferedReader(io.BytesIO(archive))))
    assert [f[3].get("warc-record-id") for f in found if f[2] is None] == ["<urn:record:0>", "<urn:record:2>"]
    assert sum(f[1] - f[0] for f in found) == len(archive)


def test_a_very_long_head_is_read_to_its_end():
    plain = gzip.decompress(warc.record("response", "urn:record:1", "http://a/", "2026-01-05T00:00:00Z", b"body"))
    long = plain.replace(b"WARC-Type", b"X-Note: " + b"n" * (3 << 20) + b"\r\nWARC-Type", 1)
    (found,) = warc.salvaged(io.BufferedReader(io.BytesIO(long)))
    assert found[2] is None and found[4].endswith(b"body")
