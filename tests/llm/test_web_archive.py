import base64
import glob
import hashlib
import zlib

from tally.llm.web_archive import list_archive, read_archive, write_archive


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def rows_of(pages, min_bytes):
    first = {}
    for page, _, html in pages:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    out = []
    for page, _, html in pages:
        size = len((html or "").encode())
        again = size >= min_bytes and page is not None and first[html or ""] != page
        out.append((page, size, digest(html), "revisit" if again else "response", first[html or ""] if again else None))
    return sorted(out, key=str)


def test_round_trip(spark, scratch):
    pages = [(i, f"http://host/{i}", f"<p>é {i % 40}</p>\r\n\r\nWARC/1.1\r\n\r\n") for i in range(300)]
    pages += [(400, None, None), (401, "http://x/\r\nWARC-Type: metadata", ""), (-3, "u", "x"), (2 ** 62, "u", "x"), (402, "long", "y" * 3_000_000),
              (None, "no id", "x"), (-3, "u", "x")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").repartition(3)
    for min_bytes in (0, 2):
        write_archive(table, f"{scratch}/{min_bytes}", min_bytes=min_bytes)
        assert sorted(map(tuple, list_archive(spark, f"{scratch}/{min_bytes}").collect()), key=str) == rows_of(pages, min_bytes)
        whole = read_archive(spark, f"{scratch}/{min_bytes}").collect()
        assert sorted((tuple(r[:5]) for r in whole), key=str) == rows_of(pages, min_bytes)
        restored = [(page, url and url.replace("\r\n", "%20%20").replace(" ", "%20"), (html or "").encode()) for page, url, html in pages]
        assert sorted(((r.page_id, r.url, bytes(r.payload)) for r in whole), key=str) == sorted(restored, key=str)


def test_no_pages(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").collect() == list_archive(spark, f"{scratch}/none").collect() == []


def test_each_record_is_a_member(spark, scratch):
    pages = [(i, f"http://host/{i}", "é" * i) for i in range(50)] + [(99, "u", "z" * 17_000_000)]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch}/m")
    members = []
    for name in glob.glob(f"{scratch}/m/part-*"):
        rest = open(name, "rb").read()
        while rest:
            unpack = zlib.decompressobj(31)
            members.append(unpack.decompress(rest))
            rest = unpack.unused_data
    assert all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members if m)
    assert len([m for m in members if m]) == len(pages) and members.count(b"") <= 1
