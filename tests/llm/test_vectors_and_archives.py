"""Exact vector search and WARC archives against plain Python versions."""

import gzip
import hashlib
import io

import numpy as np
from pyspark.sql import functions as F

from churnscope.llm import topk, warc


def test_matches_equal_brute_force(spark):
    random = np.random.default_rng(6)
    rows = [(k, random.integers(-2, 3, 6).astype(float).tolist()) for k in range(300)]  # few values, so many ties
    odd = [(None, rows[0][1]), (400, None), (450, [None] * 6), (500, [float("nan")] * 6), (550, [float("inf")] * 6), rows[7]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = topk.top_matches(table, F.col("vec_id") % 50 == 0, k=5, scale=4, block_rows=64).collect()
    expected = set()
    for query, vector in rows[::50]:
        scores = sorted((-sum(int(4 * a) * int(4 * b) for a, b in zip(vector, other)), k) for k, other in [*rows, rows[7]] if k != query)
        expected |= {(query, rank, k, -s) for rank, (s, k) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in got} == expected
    assert topk.top_matches(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_archives_round_trip_from_any_byte(spark, tmp_path):
    page = "<p>ünï</p>" * 20
    rows = [(1, "http://a.example/", "short"), (2, "u", "short"), (5, "u\n", page), (3, None, page), (4, "u", None), (None, "u", page), (6, "u", "x" * 300_000)]
    path = f"file://{tmp_path}/archives"
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    for file in (tmp_path / "archives").glob("part*"):
        assert gzip.open(file).read().startswith(b"WARC/1.1")
    for size in (97, 1 << 20):
        got = {r["record_id"]: r for r in warc.read_archive(spark, path, size).collect()}
        assert len(got) == len(rows)
        for page_id, _, html in rows:
            r = got[f"urn:page:{'' if page_id is None else page_id}"]
            assert r["payload_bytes"] == len((html or "").encode()) and r["payload_digest"] == hashlib.sha256((html or "").encode()).hexdigest()
            assert r["refers_to"] == ("urn:page:3" if html == page and page_id != 3 else None)


def test_magic_bytes_inside_a_record_are_no_record():
    stored = gzip.compress(b"WARC/1.1\r\n\r\n" + warc.MAGIC * 50, compresslevel=0)
    archive = stored + gzip.compress(b"no record") + stored
    for cut in range(0, len(archive), 7):
        halves = [*warc.records_from(io.BytesIO(archive), 0, cut), *warc.records_from(io.BytesIO(archive), cut, len(archive))]
        assert len(halves) == 2
