"""Main text and archives of made-up pages."""

import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from contrail.llm import warc
from contrail.llm.html import extract_text, main_text
from contrail.llm.warc import read_captures, url_key, write_archives

PAGE = """<html><head><title>T</title><style>p{}</style></head><body>
<header><a href=x>Home</a> Site</header><div id="sidebar"><p>Side, bar, text, commas.</p></div>
<div class="content"><div class="post"><h2>Title</h2><p>One, two &amp; three: a long
  enough   text, really.<br>next</p><div class="share-buttons">Share</div>
<ul><li>item a<li>item b</ul><form>Search</form><script>x = "</p>"</script></div>
<div class="comments"><p>Nice, post, thanks, a, lot.</p></div></div><footer>(c)</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "Title\nOne, two & three: a long enough text, really. next\nitem a\nitem b"
    assert main_text(None) == main_text("") == main_text("<nav><a href=x>menu</a></nav>") == ""
    assert main_text("<p>a &lt; b<p>c</P>") == "a < b\nc"
    assert main_text("no markup, 1 < 2") == "no markup, 1 < 2"
    assert main_text("<div>" * 5000 + "deep").endswith("deep")


def test_extract_keeps_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (None, None, None)], "id long, html string, text string")
    rows = extract_text(pages).collect()
    assert extract_text(pages).columns == ["id", "html", "text", "n_chars"]
    assert sorted((r.text, r.n_chars) for r in rows) == [("", 0), (main_text(PAGE), len(main_text(PAGE)))]


def test_url_keys():
    assert url_key("HTTPS://www.Example.org:8080/a/b?x=1#top") == "org,example,www)/a/b?x=1"
    assert url_key(None) == ")/" and url_key("http://[bad") == "http://[bad"


def test_archives_return_every_page(spark):
    same = "same payload " * 100
    rows = [(i, f"http://h{i % 7}.example/p{i % 11}", f"page {i} é " * i) for i in range(300)]
    rows += [(i, "http://hot.example/", same) for i in range(300, 340)]
    rows += [(900, None, None), (None, "http://h1.example/p1", same), (901, "a b\r\n\tc", "x\r\n\r\ny"), (901, "a b", "")]
    folder = os.path.join(tempfile.mkdtemp(prefix="contrail-warc-"), "archive")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    write_archives(pages, folder)
    got = read_captures(pages, folder).collect()
    want = []
    for i, _, html in rows:
        payload = (html or "").encode()
        revisit = html == same and i != 339
        want.append(
            (str(i), "revisit" if revisit else "response", "339" if revisit else None,
             hashlib.sha1(payload).hexdigest(), len(payload), None if revisit else payload)
        )
    assert sorted(map(str, want)) == sorted(
        str((str(r[0]), *r[1:5], None if r[5] is None else bytes(r[5]))) for r in got
    )
    some = read_captures(pages.where("page_id = 12").select("url"), folder)
    assert some.count() == len([r for r in rows if r[1] == rows[12][1]])
    assert read_captures(pages.select(F.lit("http://none/").alias("url")), folder).count() == 0
    empty = os.path.join(tempfile.mkdtemp(prefix="contrail-warc-"), "archive")
    write_archives(pages.limit(0), empty)
    assert read_captures(pages, empty).count() == 0


def test_captures_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 2000)
    rows = [(i, f"http://a.example/{i}", f"{i} " + "text " * 300) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = os.path.join(tempfile.mkdtemp(prefix="contrail-warc-"), "archive")
    write_archives(pages, folder)
    found = read_captures(pages, folder).select("record_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(int(r.record_id) for r in found) == list(range(200))
    tasks = [r.task for r in found]
    assert len(set(tasks)) > 4 and max(map(tasks.count, tasks)) < 100


def test_title_beside_the_text():
    text = "A paragraph of the story, with commas, and enough words to count as text."
    body = f'<h1>Title</h1><div class="body"><p>{text}</p><p>{text}</p></div>'
    comments = f'<div class="comments"><p>{text}</p></div>'
    assert main_text(f"<body><div>{body}{comments}</div></body>") == f"Title\n{text}\n{text}"
    assert main_text(f"<h1>Site</h1><main><p>{text}</p></main>") == text


def test_names_of_wrappers_do_not_cost_the_article():
    text = "A paragraph of the story, with commas, and enough words to count as text."
    aside = f'<div class="sidebar"><p>{text} Not this.</p></div>'
    for name in ("layout with-sidebar", "comments-open", "no-sidebar", "sidebar-layout", "page banner"):
        for tag in ("article", "main", "div"):
            story = f"<{tag}><p>{text}</p><p>{text}</p></{tag}>"
            assert main_text(f'<div class="{name}">{story}{aside}</div>') == f"{text}\n{text}"
    assert main_text(f'<div aria-hidden="false" data-id="share"><p>{text}</p></div>') == text
    assert main_text(f"<form><div><p>{text}</p></div></form>") == text
    assert main_text(f"<head><title>T</title><body><p>{text}</p>") == text
    assert main_text(f"<div hidden><p>{text}</p></div>") == ""
    replies = f'<div id="comments"><article><p>{text * 9}</p></article></div>'
    assert main_text(f"<div><p>{text}</p></div>{replies}") == text
    assert main_text(f"<article><p>{text}</p></article>{replies}") == text


def test_text_around_the_container():
    text = "A paragraph of the story, with commas, and enough words to count as text."
    body = f'<div class="body">{f"<p>{text}</p>" * 10}</div>'
    links = "<ul><li><a href=x>One</a><li><a href=y>Two</a></ul><p><a href=z>More</a></p><div>Box</div>"
    want = "\n".join(["Lead.", "Part", *[text] * 10, "End."])
    for inner in (body, f"<div>{body}</div>"):
        page = f"<div id=content><p>Lead.</p><h2>Part</h2>{inner}<p>End.</p>{links}</div>"
        assert main_text(f"<nav>Menu</nav>{page}<footer>Address</footer>") == want
    for tag in ("section", "div"):
        closing = f"<{tag}><h2>Last</h2><p>Short.</p></{tag}>"
        assert main_text(f"<div><{tag}>{body}</{tag}>{closing}</div>").endswith(f"{text}\nLast\nShort.")
    assert main_text(f"<div>Lead.{body}End.</div>") == "\n".join(["Lead.", *[text] * 10, "End."])


# Made-up pages around one made-up article.
_BODY = "".join(f"<p>Paragraph {i}, with some words, and a few more of them to read.</p>" for i in range(9))


def test_text_inside_and_beside_an_article_stays():
    icon = '<svg viewBox="0 0 1 1"/>'
    assert main_text(f"<article>{icon}<p>First, there is this.</p>{_BODY}</article>").startswith("First")
    for name in ("share-price", "search-and-rescue"):
        page = f'<article>{_BODY}<section class="{name}"><p>Own section, with text.</p></section></article>'
        assert main_text(page).endswith("Own section, with text.")
    for name in ("share", "related-posts", "newsletter-signup", "share-buttons"):
        page = f'<article>{_BODY}<section class="{name}"><p>Not part, of the text.</p></section></article>'
        assert main_text(page).endswith("to read.")
    second = "<article><p>A shorter report, on the same page, follows here.</p></article>"
    page = f"<body><nav>Menu</nav><h1>Title</h1><p>The lead, before all.</p><article>{_BODY}</article>{second}</body>"
    blocks = main_text(page).split("\n")
    assert blocks[:2] == ["Title", "The lead, before all."] and blocks[-1].startswith("A shorter report")


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, html string, text int")
    assert extract_text(none).count() == 0
