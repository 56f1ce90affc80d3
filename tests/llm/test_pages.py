"""URL verdicts and web archives."""

import hashlib
import io

import pytest

from growthlens.llm import warc_archive
from growthlens.llm.host_trust import SiteRule, judge_urls, propagate

PAGES = "page_id long, url string, html string, host string, rule int"


def link(*hosts):
    return "".join(f'<a class="x" HREF="https://{h}/p">x</a><a href="/local">y</a>' for h in hosts)


def test_rules_and_links(spark):
    """Made-up hosts: good.org vouches for friend.net, farm.net links to bad.com."""
    rules = [SiteRule("allow", "org"), SiteRule("block", "bad.com"), SiteRule("block", "good.org", "/private/")]
    pages = spark.createDataFrame([
        (1, "http://good.org/a?q=1#t", link("friend.net"), "x", 1),
        (2, "https://WWW.Good.ORG/private/x", None, "x", 1),
        (3, "http://friend.net/", link("bad.com"), "x", 1),
        (4, "http://farm.net", link("bad.com"), "x", 1),
        (5, "http://bad.com/x", link("good.org"), "x", 1),
        (6, "http://lonely.net/#x", "", "x", 1),
        (7, None, link("bad.com"), "x", 1),
        (8, "no-scheme.org/x", None, "x", 1),
        (9, "http://notgood.org?x", "", "x", 1),
    ], PAGES)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert rows == {
        1: ("good.org", "/a", "org/", "allow"), 2: ("www.good.org", "/private/x", "good.org/private/", "block"),
        3: ("friend.net", "/", None, "allow"), 4: ("farm.net", "", None, "block"),
        5: ("bad.com", "/x", "bad.com/", "block"), 6: ("lonely.net", "/", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notgood.org", "", None, "allow")}
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_ranks_equal_power_iteration(spark):
    edges = {("a", "b"): 0.5, ("a", "c"): 0.5, ("b", "c"): 1.0, ("d", "a"): 1.0}
    mass = {"a": 3.0, "d": 1.0}
    want = dict(mass)
    for _ in range(200):
        gained = {h: sum(want.get(s, 0) * w for (s, t), w in edges.items() if t == h) for h in "abcd"}
        back = 4.0 - sum(gained.values())
        want = {h: 0.85 * gained[h] + (0.15 + 0.85 * back / 4.0) * mass.get(h, 0) for h in "abcd"}
    links = spark.createDataFrame([(*e, w) for e, w in edges.items()], "source string, target string, weight double")
    seeds = spark.createDataFrame(list(mass.items()), "host string, mass double")
    got = {r.host: r["rank"] for r in propagate(links, seeds, tolerance=1e-6, most_passes=100).collect()}
    assert got == pytest.approx({h: r for h, r in want.items() if r}, abs=1e-4)


def test_archives_round_trip(spark):
    long = "<p>é" + "x" * 200 + "</p>"
    pages = spark.createDataFrame([
        (5, "http://a/1", long, "h", 1), (3, "http://a/2\r\nX: y", long, "h", 1), (9, None, long, "h", 1),
        (1, "http://a/3", "short", "h", 1), (2, "http://a/4", "short", "h", 1), (4, "http://a/5", None, "h", 1),
        (6, "http://a/6", "", "h", 1), (7, "http://a/7", "\r\n\r\nWARC/1.1\r\n" * 100_000, "h", 1)], PAGES)
    rows = {r.page_id: r for r in warc_archive.archive_pages(pages).collect()}
    assert len(rows) == 8
    for page in pages.collect():
        row, payload = rows[page.page_id], (page.html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        refers_to = 3 if page.page_id in (5, 9) else None
        assert (row.record_type, row.refers_to) == ("revisit" if refers_to else "response", refers_to)
        assert row.payload == (None if refers_to else payload)
    assert warc_archive.archive_pages(pages.limit(0)).collect() == []


@pytest.mark.parametrize("count", [1, 3, 3000])
def test_archive_starts_with_its_dictionary(count):
    file = io.BytesIO()
    writer = warc_archive.ArchiveWriter(file)
    records = [warc_archive.record_bytes(i, "http://a/", f"<html>page {i} of many</html>".encode() * 9, "0", None, "now")
               for i in range(count)]
    for record in records:
        writer.add(record)
    writer.finish()
    assert file.getvalue()[:4] == bytes.fromhex("5d2a4d18")
    file.seek(0)
    assert [f["warc-record-id"] for f, _ in warc_archive.read_records(file)] == [f"<urn:page:{i}>" for i in range(count)]
