"""Page extraction and web archives on pages made up for these tests."""

from __future__ import annotations

import gzip
import hashlib

from basketlens.llm import html_content, warc

ARTICLE = "<article><h1>Title &amp; more</h1><p>First <b>bold</b>\n text.<br>Next<p>Second&nbsp;one.</article>"


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>no</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_article_without_its_surroundings(spark):
    around = ("<header><a href='/'>Site</a></header><nav><ul><li>Menu</li></ul></nav>%s<aside>Side</aside><div class='cookie-notice'>Cookies</div>"
              "<form><p>Your mail</p></form><section id='comments'><p>Nice!</p></section><script>var a='<p>x</p>'</script><footer>Foot</footer>")
    want = "Title & more\nFirst bold text. Next\nSecond one."
    pages = [page(around % ARTICLE), page(ARTICLE), page("<div class='story'><p>Plain</p><div>page</div></div><div class='ad'>Buy</div>"), None, "", "just text", "<p>cut <b", "a < b"]
    rows = spark.createDataFrame([(i, "http://h.example/x" if i % 2 else None, p, "t") for i, p in enumerate(pages)], "page_id long, url string, html string, template string")
    got = {r["page_id"]: r["text"] for r in html_content.extract_text(rows, "html", "url").collect()}
    assert got == {0: want, 1: want, 2: "Plain\npage", 3: "", 4: "", 5: "just text", 6: "cut", 7: "a < b"}
    assert html_content.extract_text(rows.filter("false"), "html", "url").count() == 0


def test_constant_slots_are_template(spark):
    body = "<main>%s<div class='standing'>Read our terms</div><div class='story'><p>Story %d</p></div></main>"
    rows = spark.createDataFrame([(i, "http://h.example/x", page(body % ("<h2>Top</h2>" * (i % 2), i))) for i in range(6)]
                                 + [(10 + i, "http://copies.example/x", page("<main><p>Same</p></main>")) for i in range(5)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_content.extract_text(rows, "html", "url").collect()}
    assert [got[i] for i in range(6)] == [f"Story {i}" for i in range(6)] and all(got[10 + i] == "Same" for i in range(5))


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 600
    pages = [(1, "http://a/\r\nb", long), (5, None, long), (9, "http://c", long), (3, "u", "small"), (4, "u", "small"), (6, "u", None), (6, "u", None), (-2, "u", "x\r\n\r\ny")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    for name in ("one", "two"):
        warc.write_archives(rows, "page_id", "url", "html", (tmp_path / name).as_uri(), shard_bytes=2000, file_bytes=600)
    files = sorted(p.name for p in (tmp_path / "one").iterdir() if p.is_file() and not p.name.startswith("."))
    assert len(files) > 2 and all((tmp_path / "one" / f).read_bytes() == (tmp_path / "two" / f).read_bytes() for f in files)
    assert gzip.decompress((tmp_path / "one" / files[1]).read_bytes()).startswith(b"WARC/1.1\r\n")
    got = sorted((r["id"], r["record_type"], r["refers_to"] or 0, r["payload_bytes"], r["payload_digest"]) for r in warc.read_archives(spark, (tmp_path / "one").as_uri()).collect())
    want = sorted((i, "revisit" if i in (1, 5) else "response", 9 if i in (1, 5) else 0, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in pages)
    assert got == want
    warc.write_archives(rows.filter("false"), "page_id", "url", "html", (tmp_path / "none").as_uri())
    assert warc.read_archives(spark, (tmp_path / "none").as_uri()).count() == 0


def test_class_names_about_the_layout_keep_the_article(spark):
    bodies = ["<div class='content has-sidebar'><p>Text</p></div>", "<div class='site no-sidebar'><p>Text</p></div>", "<article class='post comments-open'><p>Text</p></article>",
              "<div class='sidebar-wrap'><main><p>Text</p></main><p>Links</p></div>", "<p>Text</p><div class='site-footer'>Foot</div><div id='cookie-notice'>Cookies</div>"]
    rows = spark.createDataFrame([(i, None, page(b)) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    assert {r["text"] for r in html_content.extract_text(rows, "html", "url").collect()} == {"Text"}


def test_deeply_nested_pages(spark):
    deep = ["<div>" * n + f"Story {n}" + "</div>" * n for n in (1500, 1501, 5000)]
    rows = spark.createDataFrame([(i, "http://h.example/x", page(d)) for i, d in enumerate(deep)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_content.extract_text(rows, "html", "url").collect()} == {0: "Story 1500", 1: "Story 1501", 2: "Story 5000"}
