"""Page texts and web archives on small built pages."""

from __future__ import annotations

import hashlib
import io
import random

import pytest

from stockflow.llm import warc
from stockflow.llm.html_blocks import split_blocks
from stockflow.llm.wrappers import _aligned, align, extract_text, main_texts, page_tokens

SCHEMA = "page_id long, url string, html string, text string"


def _page(title: str, *paragraphs: str, notice: str = "") -> str:
    return (f"<html><head><title>{title}</title><script>if (a < b) x('</p>')</script></head><body>"
            f"<nav><ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul></nav>{notice}"
            f"<div class='main-text'><h1>{title}</h1>{''.join(f'<p>{p}' for p in paragraphs)}</div>"
            "<div>Printed on recycled pixels</div><footer>&copy; Us</footer></body></html>")


def test_blocks_of_an_article():
    html = """<body><header>Site</header><!-- <p>no --><article><header><h1>A &amp; B</h1></header>
        <p>One<br>two <b>th</b>ree&nbsp;!<p class="ad">Buy<p>Four</p><section id=comments>
        <p>First!</section><aside>See also</aside><ul><li>five</ul></article><form>Mail</form>"""
    assert extract_text(html) == "A & B\nOne two three !\nFour\nfive"
    assert extract_text("") == "" == extract_text("<nav>only</nav><p> </p>")
    assert extract_text("1 < 2 <3 <cut off") == "1 < 2 <3"


def test_page_parts_are_known_by_name_and_role():
    html = """<div class="siteHeader">Site</div><div role="complementary">More</div>
        <div class="layout has-sidebar"><p>Text</p><div id="userComments"><p>First!</p></div>
        <div class="sidebar">Links</div></div><div role="contentinfo">Us</div>"""
    assert extract_text(html) == "Text"


def test_articles_in_odd_places():
    story = "".join(f"<p>Part {i} of a long story about the price of rice.</p>" for i in range(9))
    text = "\n".join(f"Part {i} of a long story about the price of rice." for i in range(9))
    form = "<form><input name=q><label>Mail</label><p>Your address</p></form>"
    assert extract_text(f"<form id=page><nav>Menu</nav><article>{story}</article></form>") == text
    assert extract_text(f"<form id=page><h1>Rice</h1>{story}</form>") == f"Rice\n{text}"
    assert extract_text(f"<div>{story}</div>{form}") == text and extract_text(form) == ""
    assert extract_text(f"<div class='entry-header'><h1>Rice</h1></div>{story}") == f"Rice\n{text}"
    for name in ("market-share", "elementor-widget-container"):
        assert extract_text(f"<div class='{name}'>{story}</div>") == text
    for name in ("share-buttons", "widget", "site-header", "socialShare", "comment-list"):
        assert extract_text(f"<div class='{name}'><p>Rice</p></div>{story}") == text
    assert extract_text(f"<div>{story}</div><article><p>Read this next</p></article>") == text


def test_odd_pages_hide_no_template(spark):
    """An empty page, an error page and a long notice; a host of copies keeps its article."""
    notice = f"<div>{'Prices may change without warning. ' * 9}</div>"
    rows = [(i, "http://a.example/x", f"<div><h1>Title {i}</h1>{'<p>Some words' * 40}</div>{notice}", "")
            for i in range(24)]
    rows += [(50, "http://a.example/", "", ""), (51, "http://a.example/e", "<h1>Not found</h1>", "")]
    rows += [(i, "http://copies.example/", rows[0][2], "") for i in range(60, 80)]
    rows += [(80, "http://copies.example/", rows[1][2], "")]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    words = "\n".join(["Some words"] * 40)
    assert all(got[i] == f"Title {i}\n{words}" for i in range(24))
    assert got[50] == "" and got[51] == "Not found"
    assert all(got[i].startswith(f"Title 0\n{words}") for i in range(60, 80))


def test_wrappers_of_irregular_pages_stay_short():
    rng = random.Random(4)
    tags = ["<div>", "</div>", "<ul>", "</ul>", "<p>a", "<li>b", "<h2>c", "<td>d", "<section>", "</section>"]
    pages = [(1, page_tokens(split_blocks("".join(rng.choices(tags, k=60))))) for _ in range(300)]
    lengths = [len(_aligned(pages[:n])[1]) for n in (100, 300)]
    assert lengths[1] < 1.5 * lengths[0] < 1500


def test_wrapper_has_slots_options_and_repeats():
    pages = [_page("One", "a", "b"), _page("Two", "c"),
             _page("Three", "d", "e", "f", notice="<aside>Sale</aside>")]
    wrapper = page_tokens(split_blocks(pages[0]))
    for page in pages[1:]:
        wrapper = align(wrapper, page_tokens(split_blocks(page)))
    tokens = {t.shape: t for t in wrapper}
    assert tokens["h1#"].text == "#" and tokens["p#"].repeated and tokens["li#"].repeated
    assert tokens["<aside>"].optional and not tokens["<nav>"].optional


def test_template_text_is_left_out(spark):
    rows = [(i, f"http://a.example/{i}", _page(f"Title {i}", f"Text {i}", "More"), "x")
            for i in range(12)]
    rows += [(20, "http://b.example/", _page("Alone", "Here"), None), (21, None, None, None),
             (22, "odd url", "", None), (0, "http://a.example/0", rows[0][2], None)]
    got = main_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert all(texts[i] == f"Title {i}\nText {i}\nMore" for i in range(12))
    assert texts[20] == "Alone\nHere\nPrinted on recycled pixels"
    assert texts[21] == texts[22] == ""
    assert main_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    big, small = "ß<p>" * 400, "tiny"
    rows = [(1, "http://a/", big, ""), (5, None, big, ""), (3, "http://c/\nd", big, ""),
            (2, "u", small, ""), (4, "u", small, ""), (6, "u", None, ""), (-7, "u", "x" * 200_000, "")]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    files = warc.write_archives(pages, f"file://{tmp_path}/archives")
    got = {r.page_id: r for r in warc.read_archives(files).collect()}
    assert got.keys() == {r[0] for r in rows}
    for i, url, html, _ in rows:
        payload = (html or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == hashlib.sha1(payload).hexdigest()
        revisit = i in (1, 3)
        assert (got[i].record_type, got[i].refers_to) == (
            ("revisit", 5) if revisit else ("response", None))
        assert got[i].payload == (None if revisit else payload)
        assert got[i].url == (" ".join(url.split()) if url else None)
    empty = warc.write_archives(spark.createDataFrame([], SCHEMA), f"file://{tmp_path}/none")
    assert warc.read_archives(empty).count() == 0


def test_archives_keep_long_ids(spark, tmp_path):
    ids = {"a" * 1500: [(1 << 60) + 1, (1 << 60) + 3], "b" * 1500: [-(1 << 62) - 1, -(1 << 62) - 3],
           "c" * 1500: [None, (1 << 53) + 1], "d" * 1600: [None], "e": [7, 9]}
    rows = [(i, "u", html, "") for html, held in ids.items() for i in held]
    files = warc.write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), f"file://{tmp_path}/ids")
    got = warc.read_archives(files).collect()
    refers = {(r.page_id, r.payload_bytes): r.refers_to for r in got}
    assert refers == {(i, len(html)): max(x for x in held if x is not None)
                      if len(held) > 1 and len(html) > 1 and i != max(x for x in held if x is not None)
                      else None for html, held in ids.items() for i in held}
    assert {r.payload.decode() for r in got if r.record_type == "response"} == set(ids)


def test_damaged_archives_are_errors():
    date = "2025-01-01T00:00:00Z"
    data = b"".join(warc.record(i, "u", b"payload %d" % i, date) for i in range(3))
    assert [warc.parse_record(r)[0] for r in warc.members(io.BytesIO(data))] == [0, 1, 2]
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(data[:-9])))
    (raw,) = warc.members(io.BytesIO(warc.record(1, "u", b"payload", date)))
    with pytest.raises(ValueError):
        warc.parse_record(raw.replace(b"payload\r", b"pay10ad\r"))
