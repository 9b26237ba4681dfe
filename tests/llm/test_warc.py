import hashlib

import pytest
from pyspark.sql import functions as F

from aerostar.llm.warc import read_archives, write_archives

BIG = b"<p>" + bytes(range(256)) * 40 + b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>"
PAYLOADS = {
    1: BIG, 2: BIG, 3: b"small", 4: b"small", 5: None, 6: b"", 7: b"\r\n\r\n", 8: "é\n".encode() * 3000, 9: BIG,
    10: b"x" * 1000, 11: b"x" * 1000, 12: b"x" * 999, 13: b"x" * 999,
}


@pytest.mark.parametrize("segment_bytes", [100, 1 << 20])
def test_payloads_come_back(spark, tmp_path, segment_bytes):
    rows = [(key, None if key == 3 else f"http://a.org/{key}\r\nX: y", bytearray(x) if x is not None else None)
            for key, x in PAYLOADS.items()]
    records = spark.createDataFrame(rows, "record_id long, target_uri string, payload binary")
    folder = str(tmp_path / "archives")
    write_archives(records.repartition(3), folder, segment_bytes)
    chunks = read_archives(spark, folder).orderBy(F.col("record_id").cast("int"), "chunk_no").collect()
    assert max(len(c.payload) for c in chunks) <= segment_bytes
    revisits = {1: "9", 2: "9", 10: "11"}
    for key, payload in PAYLOADS.items():
        own = [c for c in chunks if c.record_id == str(key)]
        payload = payload or b""
        assert own[-1].payload_digest == hashlib.sha1(payload).hexdigest()
        assert own[-1].payload_bytes == len(payload) and [c.is_last for c in own] == [False] * (len(own) - 1) + [True]
        assert own[0].refers_to == revisits.get(key)
        assert own[0].record_type == ("revisit" if key in revisits else "response")
        if key not in revisits:
            assert b"".join(c.payload for c in own) == payload
            assert [c.chunk_no for c in own] == list(range(len(own)))


def test_no_records(spark, tmp_path):
    folder = str(tmp_path / "none")
    write_archives(spark.createDataFrame([], "record_id long, target_uri string, payload binary"), folder)
    assert read_archives(spark, folder).count() == 0
