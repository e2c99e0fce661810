"""URL judgements, archive conversion, and the corpus pipeline."""

from __future__ import annotations

import gzip
import random

import corpus_pipeline
import pytest

from barflow.llm import archives, url_templates


def test_the_longest_fitting_rule_decides(spark):
    urls = {
        "http://Shop.COM/x?y": ("shop.com", "/x", "com/", "allow"),
        "https://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1#z": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://x.net/fr/": ("x.net", "/fr/", "net/fr/", "block"),
        "http://notexample.org": ("notexample.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_templates.judged(pages).collect()}
    assert found == urls
    assert url_templates.judged(pages.limit(0)).count() == 0


def test_templates_carry_block_rates_to_pages_without_rule(spark):
    urls = [f"http://a.net/{lang}/{i}.html" for lang in ("fr", "es", "it") for i in range(20)] + [f"http://b.net/it/{i}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = url_templates.judged(pages).where("rule is null").select("host", "template", "verdict").distinct().collect()
    assert {tuple(r) for r in found} == {("a.net", "/*/*.html", "block"), ("b.net", "/it/*", "allow")}


@pytest.mark.parametrize("sections", [8, 12, 30])
def test_branches_with_nothing_in_common_stay_apart(spark, sections):
    """However many sections a site has, its blog is not judged by its French pages; addresses are made up."""
    names = ["".join(chr(97 + int(d)) for d in str(1000 + i)) for i in range(2 * sections)]
    urls = [f"http://a.net/{'fr' if i < sections else 'blog'}/{name}/{n}" for i, name in enumerate(names) for n in range(9)]
    pages = spark.createDataFrame(list(enumerate(urls * 2)), "page_id bigint, url string")
    found = url_templates.judged(pages).select("template", "verdict").distinct().collect()
    assert {tuple(r) for r in found} == {("/fr/*/*", "block"), ("/blog/*/*", "allow")}


def test_templates_equal_a_plain_comparison_of_all_siblings(spark):
    """Continuations are equal or disjoint here, so the sketches decide exactly; paths are made up."""
    rng = random.Random(6)
    groups = [[f"{g}{'xyz'[k]}" for k in range(3)] for g in "abcd"]
    shapes = sorted({f"/{top}/{leaf}" for top in ("p", "q", "r", "s", "t") for leaf in groups["pqrst".index(top) * 2 % 4]} | {f"/u/{rng.choice('mn')}/v"})
    branches = {}
    for shape in shapes:
        parts = shape.split("/")
        for depth in range(1, len(parts)):
            branches.setdefault((*parts[:depth], None, parts[depth]), set()).add(tuple(parts[depth + 1 :]))
    want = {}
    for shape in shapes:
        parts = shape.split("/")
        alike = [any(k[:-1] == (*parts[:d], None) and k[-1] != parts[d] and v == branches[(*parts[:d], None, parts[d])] for k, v in branches.items()) for d in range(1, len(parts))]
        want[shape] = "/".join([parts[0], *("*" if a else p for a, p in zip(alike, parts[1:]))])
    table = spark.createDataFrame([("h", s, 1, 0, 0) for s in shapes], "host string, shape string, addresses bigint, labelled bigint, blocked bigint")
    assert {r["shape"]: r["template"] for r in url_templates.templates(table).collect()} == want
    long = spark.createDataFrame([(1, "http://h/" + "a/" * 3000), (2, None)], "page_id bigint, url string")
    assert [r["verdict"] for r in url_templates.judged(long).collect()] == ["allow", "allow"]


def arc(version: int, documents: list[tuple[str, bytes]]) -> bytes:
    more = " Result-code Checksum Location Offset Filename" if version == 2 else ""
    about = f"{version} 0 test\nURL IP-address Archive-date Content-type{more} Archive-length\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20200102030405 text/plain %d\n%s\n" % (len(about), about)
    for url, data in documents:
        out += f"{url} 192.0.2.1 20200102030405 image/png{' 200 - - 0 t.arc' if version == 2 else ''} {len(data)}\n".encode() + data + b"\n"
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_archives_survive_conversion_byte_by_byte(spark, scratch, version):
    odd = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n"
    page = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + odd
    first = arc(version, [("http://x/a b.png", odd), ("http://x/", page), ("dns:x", b"")])
    files = [("a", bytearray(first)), ("b", bytearray(gzip.compress(arc(version, [("http://x/2", page)])))), ("c", None)]
    records = archives.converted(spark.createDataFrame(files, "path string, content binary"), least_bytes=1)
    archives.write_warc(records, f"{scratch}/warc")
    found = {r["url"]: r for r in archives.read_warc(spark.read.format("binaryFile").load(f"{scratch}/warc")).collect()}
    assert {u: r["record_type"] for u, r in found.items()} == {"http://x/a b.png": "resource", "http://x/": "revisit", "dns:x": "resource", "http://x/2": "revisit"}
    assert {r["payload_digest"] for u, r in found.items() if u != "dns:x"} == {archives.digest(odd)}
    assert found["http://x/2"]["refers_to_source"] == found["http://x/a b.png"]["source"]
    assert found["http://x/2"]["payload_bytes"] == len(odd) and found["http://x/"]["date"] == "2020-01-02T03:04:05Z"


def test_pipeline_keeps_clean_documents_once_per_class(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, small_tables)
        assert docs.columns == before.columns, name
        assert 0.7 * before.count() < docs.count() <= before.count(), name
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, small_tables).select("doc_id").collect()} <= {r["doc_id"] for r in docs.collect()}
