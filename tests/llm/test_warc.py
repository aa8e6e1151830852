import hashlib

import pyarrow.fs as pafs
import zstandard

from storepulse.llm.warc import address_fields, read_archives, read_seek_table, write_archives
from storepulse.session import new_path

PAGE = "<p>é\r\n\r\nWARC/1.1</p>" + "x" * 100
ROWS = [(3, "http://a/é b%20?q=1\n", PAGE), (1, None, PAGE), (2, "u", PAGE), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", ""), (8, "v", "y" * 500_000)]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS bundle", "'y' AS record_type")


def test_round_trip(spark):
    got = {r.page_id: r for r in read_archives(write_archives(pages(spark, ROWS), frame_bytes=300)).collect()}
    assert len(got) == len(ROWS)
    for page_id, url, html in ROWS:
        data, r = (html or "").encode(), got[page_id]
        revisit = html == PAGE and page_id != 1
        assert (r.record_type, r.refers_to) == (("revisit", 1) if revisit else ("response", None))
        assert (r.payload_bytes, r.payload_digest, r.url) == (len(data), hashlib.sha256(data).hexdigest(), url)
        assert r.payload == (None if revisit else html or "")


def test_other_tools_see_the_address_that_was_fetched():
    uri = lambda url: address_fields(url)[0].partition(": ")[2]
    assert uri("http://a/c%20d?q=1&r=[2]#x") == "http://a/c%20d?q=1&r=[2]#x"
    assert uri("http://a/é 100%") == "http://a/%C3%A9%20100%25"
    assert len(address_fields("http://a/c%20d")) == 1


def test_bundles_are_plain_zstandard_with_independent_frames(spark):
    folder = new_path(spark, "warc-test")
    index = write_archives(pages(spark, ROWS).coalesce(1), folder, frame_bytes=300).collect()
    fs, path = pafs.FileSystem.from_uri(index[0].bundle) if ":" in index[0].bundle else (pafs.LocalFileSystem(), index[0].bundle)
    with fs.open_input_file(path) as file:
        frames = read_seek_table(file)
        file.seek(0)
        whole = zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read()
    assert len(frames) > 1 and len(whole) == sum(f[2] for f in frames)
    before = [sum(f[2] for f in frames[:n]) for n in range(len(frames))]
    for r in index:
        if r.bundle == index[0].bundle:
            assert f"<urn:page:{r.page_id}>".encode() in whole[before[r.frame] + r.offset :][:200]


def test_empty_table(spark):
    assert read_archives(write_archives(pages(spark, []))).collect() == []
