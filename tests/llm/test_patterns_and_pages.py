"""Personal data, page text and archives on small made-up inputs."""

from __future__ import annotations

import base64
import hashlib
import random
import re

from martkit.llm.html import extract_text, style_tree
from martkit.llm.personal_data import KINDS, SegmentField, all_spans, base_spans, find_personal_data, fit_field, luhn
from martkit.llm.warc import read_archives, write_archives


def _plain_patterns(text):
    """The base rules written as plain regular expressions."""

    def digits(s):
        return re.sub("[^0-9]", "", s)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(p, text) if ok(m[0])] for k, (p, ok) in rules.items()}


def test_base_spans_equal_plain_patterns():
    rng = random.Random(5)
    parts = ["a@b.c", "@", ".", "1", "23", "4111111111111111", "+1", " ", "-", "x.", "(", "255.", "0.", "é", "\n", "%"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert base_spans(text) == _plain_patterns(text), text


def test_field_finds_neighbouring_numbers_that_patterns_miss(spark):
    # Made-up card numbers and addresses.
    rows = [(i, f"call +1 (555) 010-{1000 + i} or pay 4111111111111111 at 10.0.0.{i} x{i}@mail.example.com") for i in range(60)]
    field = fit_field(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "pay 4111111111111111 5500005555555559 now"
    base, spans = all_spans(text, field)
    assert base["card"] == [] and spans["card"] == [(4, 20), (21, 37)]
    assert all_spans("in 2024 we sold 1234 of 99 things", field)[1] == {k: [] for k in KINDS}


def test_personal_data_of_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (None, "x@y.zz", "b"), (None, "x@y.zz", "b"), (3, "é " * 50_000 + "1.2.3.4", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r["doc_id"]: r for r in find_personal_data(docs, SegmentField()).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert got[1]["base_sha256"] == got[2]["base_sha256"] == empty and got[1]["spans"] == ""
    assert got[None]["n_email"] == 1 and got[None]["spans"] == "email:0:6"
    assert got[3]["spans"] == "ip:100000:100007"
    assert find_personal_data(docs.limit(0), SegmentField()).count() == 0


def _page(i, menu="Home", article=None):
    text = article or f"<h1>Title {i}</h1><p>Body &amp; more\n of {i}<br>next<p>Last <b>bold</b> {i}"
    return f"<html><head><title>t</title><script>var a='<p>';</script></head><body><div class=top>{menu}</div>{text}<footer>f{i}</footer>"


def test_repeated_branches_and_furniture_are_cut(spark):
    pages = [(i, "http://Host.example/x", _page(i)) for i in range(20)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3\nBody & more of 3 next\nLast bold 3"


def test_layouts_named_after_their_sidebar_keep_their_text(spark):
    side = "<div class=sidebar>Links {0}</div>"
    layouts = {
        "body": "<body class='right-sidebar'><div><p>Story {0} is told here</div>" + side,
        "plain": "<body><div class='content with-sidebar'><p>Story {0} is told here" + side + "</div>",
        "article": "<body><div class='content with-sidebar'><article><p>Story {0} is told here</article></div>" + side,
        "form": "<body><form id=page><div><p>Story {0} is told here</div>" + side + "</form>",
    }
    pages = [(i, f"http://{host}/{i}", page.format(i)) for host, page in layouts.items() for i in range(5)]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(got) == 20 and {(r["page_id"], r["text"]) for r in got} == {(i, f"Story {i} is told here") for i in range(5)}


def test_copies_of_a_page_do_not_make_its_text_furniture(spark):
    def page(i):
        return f"<body><ul class=menu><li>Home</ul><div><p>Story {i} is told here</div>"

    pages = [(i, "http://pair.example/", page(0)) for i in range(2)]
    pages += [(i, "http://many.example/", page(max(0, i - 30))) for i in range(33)]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)).collect()
    assert len(got) == 35 and all(r["text"] == f"Story {max(0, r['page_id'] - 30)} is told here" for r in got)


def test_pages_with_odd_content(spark):
    rows = [
        (1, None, None),
        (2, "http://a", ""),
        (3, "not a url", "plain &lt;text&gt;"),
        (4, "http://b/", "<article><aside>no</aside><p>yes</article><div class='comments'><p>no</div>"),
        (4, "http://b/", "<article><aside>no</aside><p>yes</article><div class='comments'><p>no</div>"),
        (5, "http://c/", "</p></div>stray <li>end<"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumnRenamed("x", "text")
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in extract_text(pages).collect())
    assert got == [(1, "", 0), (2, "", 0), (3, "plain <text>", 12), (4, "yes", 3), (4, "yes", 3), (5, "stray\nend<", 10)]
    assert extract_text(pages.limit(0)).count() == 0 and style_tree(pages.limit(0)).count() == 0


def test_archives_come_back_whole(spark, scratch_dir):
    # A made-up page that holds what looks like the end of its record and two further records.
    tricky = (
        "x WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nzz\r\n\r\n"
    )
    rows = [(1, "http://a/ b\n", None), (2, None, ""), (3, "u", tricky), (4, "u", tricky), (5, "é", "é" * 30_000), (6, "u", "WARC/1.1\r\n"), (7, "u", "a\r\n\r\n")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), scratch_dir + "/archive")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")  # splits within records
    try:
        found = {int(r["page_id"]): r for r in read_archives(spark, scratch_dir + "/archive").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(found) == [1, 2, 3, 4, 5, 6, 7]
    revisits = {1: "2", 3: "4"}
    for page, _, html in rows:
        data, record = (html or "").encode(), found[page]
        assert record["payload_bytes"] == len(data)
        assert record["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert record["refers_to"] == revisits.get(page)
        assert record["payload"] == (None if page in revisits else data)


def test_pages_without_an_id_are_responses(spark, scratch_dir):
    rows = [(None, "u", "same"), (4, "u", "same"), (None, None, None), (3, "u", "same")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir + "/no-ids")
    found = [(r["page_id"], r["record_type"], r["refers_to"]) for r in read_archives(spark, scratch_dir + "/no-ids").collect()]
    assert sorted(found, key=str) == [("3", "revisit", "4"), ("4", "response", None), (None, "response", None), (None, "response", None)]


def test_reads_archives_of_the_older_version(spark, scratch_dir):
    # Made-up records as other writers lay them out.
    http = "HTTP/1.1 200 OK\r\ncontent-length: 4\r\n\r\nbody"
    record = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a/\r\nContent-Length: {len(http)}\r\n\r\n{http}\r\n\r\n"
    spark.createDataFrame([(record * 3,)], "value string").coalesce(1).write.option("lineSep", "\n").text(scratch_dir + "/older")
    found = read_archives(spark, scratch_dir + "/older").collect()
    assert [(r["url"], r["payload_bytes"], bytes(r["payload"])) for r in found] == [("http://a/", 4, b"body")] * 3


def test_archive_of_no_pages(spark, scratch_dir):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch_dir + "/none")
    assert read_archives(spark, scratch_dir + "/none").count() == 0


def _texts(spark, pages):
    return {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}


def test_page_numbers_in_class_names_do_not_hide_the_menu(spark):
    page = "<body class='postid-{0} single'><div id=top-{0}>Home Shop Contact</div><div class=entry><p>Story {0} is told here</div>"
    got = _texts(spark, [(i, f"http://blog.example/{i}", page.format(i)) for i in range(12)])
    assert got == {i: f"Story {i} is told here" for i in range(12)}


def test_buttons_labels_and_inline_adverts_are_cut_from_their_block(spark):
    page = (
        "<article><p>Story {0}<button>Share this</button> goes <span class='ad'>Buy <span>now</span></span>on"
        "<label>Mail</label> and <span class='comment'>on</span></p></article>"
    )
    got = _texts(spark, [(i, "http://a.example/", page.format(i)) for i in range(4)])
    assert got == {i: f"Story {i} goes on and on" for i in range(4)}


def test_a_notice_between_the_paragraphs_is_cut(spark):
    page = "<body><div class=text><p>We use small files.<p>Story {0} is told here<p>and ends {0}</div>"
    got = _texts(spark, [(i, "http://a.example/", page.format(i)) for i in range(9)])
    assert got == {i: f"Story {i} is told here\nand ends {i}" for i in range(9)}


def test_very_long_pages_and_clashing_columns(spark):
    words = "<article>" + "".join(f"<p>part {i} of a long page" for i in range(20_000)) + "</article>"
    pages = spark.createDataFrame([(1, "http://a/", words, "x", 5, 7)], "page_id long, url string, html string, text string, page long, cuts long")
    (row,) = extract_text(pages).collect()
    assert row["text"].count("\n") == 19_999 and row["n_chars"] == len(row["text"])


def test_field_chooses_the_best_of_all_segmentations():
    """Against trying every set of disjoint segments of short made-up zones."""
    field = SegmentField()
    rng = random.Random(8)
    parts = ["4111111111111111", "55", "5500005555555559", " ", " ", "-", "+1", "555 010 1234", "a@b.cc", "10.0.0.1", "."]

    def most(segments, free):
        rest = [s for s in segments if s[0] >= free]
        return max((score + most(rest, end) for start, end, score in rest), default=0.0)

    for _ in range(300):
        field.weights = {kind: [rng.uniform(-5, 0), *(rng.uniform(-1, 3) for _ in range(5))] for kind in KINDS}
        text = "".join(rng.choices(parts, k=4))
        borders, segments = field.segments(text, 0, len(text))
        scored = {(kind, borders[i], borders[j]): field._score(kind, f) for i, j, kind, f in segments}
        useful = [(i, j, score) for (_, i, j), score in scored.items() if score > 0]
        chosen = field.best(text, 0, len(text))
        assert all(a[2] <= b[1] for a, b in zip(chosen, chosen[1:]))
        assert abs(sum(scored[c] for c in chosen) - most(useful, 0)) < 1e-9


def test_long_tables_of_numbers_and_many_addresses():
    rng = random.Random(4)
    numbers = " ".join(str(rng.randint(0, 99_999)) for _ in range(40_000))
    addresses = "a@b.cc " * 20_000
    base, spans = all_spans(numbers + "\n" + addresses, SegmentField())
    assert len(base["email"]) == 20_000 and spans == base
