import gzip
import hashlib

from ohlcflow.llm.archives import read_arc, read_warc, write_warc
from pyspark.sql import functions as F

ONE = "1 0 org\nURL IP-address Archive-date Content-type Archive-length\n"
TWO = "2 0 org\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def archive(version, records):
    """A small ARC file made up for the test."""
    data = f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain {len(version)}\n{version}\n".encode()
    for url, content in records:
        more = "200 - - 0 a.arc " if version is TWO else ""
        data += f"{url} 1.2.3.4 20010203040506 text/html {more}{len(content)}\n".encode() + content + b"\n"
    return data


def test_archives_survive_the_conversion(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n"
    bodies = [b"", b"short", b"x" * 200, b"x" * 200, bytes(range(256)), b"WARC/1.1\r\n\r\n\nhttp://a 1 2 3 4\n" * 9, "é".encode() * 60]
    first = [(f"http://a/{i} with space", http % len(body) + body) for i, body in enumerate(bodies)]
    second = [("http://b/1", http % 200 + b"x" * 200), ("dns:b", b"no http"), ("http://b/2", http % 5 + b"short")]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(archive(ONE, first))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(archive(TWO, second)))
    write_warc(read_arc(spark, str(tmp_path / "arc")), str(tmp_path / "warc"), order=F.col("target"))
    rows = read_warc(spark, str(tmp_path / "warc")).collect()
    assert sorted(row.type for row in rows) == ["resource"] + ["response"] * 7 + ["revisit"] * 2 + ["warcinfo"] * 2
    by_target = {row.target: row for row in rows if row.target}
    for url, content in first + second:
        body = content.partition(b"\r\n\r\n")[2] if content.startswith(b"HTTP") else content
        row = by_target[url]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert row.date == "2001-02-03T04:05:06Z"
        assert row.type == "revisit" or bytes(row.payload) == body
    original = by_target["http://a/2 with space"]
    assert {row.refers_to for row in rows if row.type == "revisit"} == {original.record_id} and original.type == "response"


def test_files_cut_short_lose_their_last_record_only(spark, tmp_path):
    pages = [(f"http://a/{i}", bytes([65 + i]) * 300) for i in range(3)]
    whole = archive(ONE, pages)
    arc = {"plain.arc": whole[:-100], "packed.arc.gz": gzip.compress(whole[:-301]) + gzip.compress(whole[-301:])[:-40],
           "bare.arc": archive("1 0 org", pages[:1]), "empty.arc": b"", "other.arc": b"\n\nno archive 1 2 3"}
    (tmp_path / "arc").mkdir()
    for name, data in arc.items():
        (tmp_path / "arc" / name).write_bytes(data)
    found = sorted(row.target for row in read_arc(spark, str(tmp_path / "arc")).collect() if row.type != "warcinfo")
    assert found == ["http://a/0"] * 3 + ["http://a/1"] * 2

    def record(n, length):
        return f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: {n}\r\n{length}\r\n".encode() + b"12345\r\n\r\n"

    sized = [record(n, "Content-Length: 5\r\n") for n in range(3)]
    (tmp_path / "warc").mkdir()
    (tmp_path / "warc" / "content.warc").write_bytes(sized[0] + record("no length", "") + sized[1] + sized[2][:-6])
    (tmp_path / "warc" / "header.warc").write_bytes(sized[2] + sized[0][:30])
    assert sorted(row.target for row in read_warc(spark, str(tmp_path / "warc")).collect()) == ["0", "1", "2"]
