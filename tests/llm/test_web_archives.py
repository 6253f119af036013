import gzip

from pyspark.sql import functions as F

from basketry.llm.web_archives import convert_archives, payload_digest, read_arc, read_warc, whole_payloads

DEFINITIONS = {1: b"URL IP-address Archive-date Content-type Archive-length",
               2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc_file(version, captures):
    """Bytes of an ARC file, made up for the test."""
    about = b"%d 0 test\n%s\n\n" % (version, DEFINITIONS[version])
    out = [b"filedesc://test.arc 0.0.0.0 19990101000000 text/plain %d\n%s" % (len(about), about)]
    for url, kind, block in captures:
        more = b"" if version == 1 else b"200 - - 0 test.arc "
        out.append(b"%s 192.0.2.7 19990102030405 %s %s%d\n%s" % (url, kind, more, len(block), block))
    return b"\n".join(out) + b"\n"


HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAYLOADS = [b"", b"line\n\nline\r\n", b"\n", "é\r".encode(), b"\xff\xfe\x00bytes", b"WARC/1.1\r\n\r\n" * 3, b"x\n" * 200_000, b"line\n\nline\r\n"]


def test_converted_archives_keep_every_payload(spark, tmp_path):
    source = tmp_path / "arc"
    source.mkdir()
    for version in (1, 2):
        captures = [(b"http://test.example/a b?%d" % i, b"text/html", HTTP + p) for i, p in enumerate(PAYLOADS)]
        captures.append((b"dns:test.example", b"text/dns", b"made up record"))
        (source / f"v{version}.arc.gz").write_bytes(gzip.compress(arc_file(version, captures)))
    (source / "none.arc.gz").write_bytes(gzip.compress(b""))
    captured = read_arc(spark, str(source)).collect()
    assert sorted(bytes(r.payload) for r in captured) == sorted([*PAYLOADS, b"made up record"] * 2)
    assert {r.date for r in captured} == {"1999-01-02T03:04:05Z"}
    assert len({r.record_id for r in captured}) == len(captured) and {r.ip for r in captured} == {"192.0.2.7"}

    convert_archives(spark, str(source), str(tmp_path / "warc"), order=F.col("record_id"), least_bytes=1)
    records = read_warc(spark, str(tmp_path / "warc"))
    stored = {r.record_id: r for r in records.collect()}
    assert {r.record_id: (r.uri, r.payload_digest) for r in captured} == {i: (r.uri, r.payload_digest) for i, r in stored.items()}
    for r in stored.values():
        first = stored[r.refers_to] if r.refers_to else r
        assert (r.record_type == "revisit") == bool(r.refers_to) and payload_digest(bytes(first.payload)) == r.payload_digest
        assert first.record_type != "revisit" and first.record_id <= r.record_id
    assert sum(r.record_type == "revisit" for r in stored.values()) == 2 * len(PAYLOADS) + 2 - len({*PAYLOADS}) - 2
    sizes = {r.record_id: r.payload_bytes for r in whole_payloads(records).collect()}
    assert sizes == {r.record_id: len(r.payload) for r in captured}


def test_a_file_that_is_cut_off_keeps_what_is_there(spark, tmp_path):
    (tmp_path / "cut.arc.gz").write_bytes(gzip.compress(arc_file(1, [(b"http://test.example/", b"text/html", HTTP + b"0123456789")])[:-6]))
    assert [bytes(r.payload)[:5] for r in read_arc(spark, str(tmp_path)).collect()] == [b"01234"]
