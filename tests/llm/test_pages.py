"""Main-text extraction on pages the model was not trained on, and URL filters against a plain search of the lists."""

import random
from datetime import datetime, timedelta

from zonewarden.llm import main_text as mt
from zonewarden.llm import url_filters as uf
from zonewarden.llm.labelled_pages import LAYOUTS, filled

PAGE = """<html><head><title>t</title><style>p{}</style></head><body><div class="site-nav"><a href="/">Home</a></div>
<div class="post-body"><h1>A title</h1><p>First &amp; <b>bold</b>
   text, long enough to be a paragraph<br>of its own.<script>var x = "</p>";</script><p>Second one, which nobody closed, follows here.
</div><div id="comments"><p>I liked this very much, thank you for it.</p></div><footer>&copy; someone</footer>"""


def test_extracts_blocks():
    assert mt.main_text(PAGE, mt.trained_weights()) == (
        "A title\n\nFirst & bold text, long enough to be a paragraph of its own.\n\nSecond one, which nobody closed, follows here.")


def test_head_without_end_tag():
    weights = mt.trained_weights()
    for page in (PAGE.replace("</head>", ""), PAGE.replace("</head><body>", "")):
        assert page != PAGE and mt.main_text(page, weights) == mt.main_text(PAGE, weights)
    assert [text for _, text in mt.read_page("<head><title>t</title>Text at once<p>and more")[1]] == ["Text at once", "and more"]


def test_held_out_pages():
    rng, wrong, total = random.Random(77), 0, 0
    for layout in LAYOUTS * 3:
        elements, blocks = mt.read_page(filled(layout, rng))
        likely = dict(zip(map(id, elements), mt.marginals(elements, mt.trained_weights())[0]))
        wrong += sum((likely[id(e)] >= 0.5) != e.main for e, _ in blocks)
        total += len(blocks)
    assert wrong <= 0.05 * total


def test_marginals_match_enumeration():
    elements, _ = mt.read_page("<div><p>ab</p><ul><li>c</li></ul></div>")
    weights = {"tag p": 0.7, "tag div": -0.4, "tag li": 0.3, "both": 1.1, "below": -0.8}
    odds, total = [0.0] * len(elements), 0.0
    for state in range(2 ** len(elements)):
        on = {id(e): state >> i & 1 for i, e in enumerate(elements)}
        score = sum(on[id(e)] * (sum(weights.get(f, 0) for f in e.features)
                                 + (weights["both" if on[id(e.parent)] else "below"] if e.parent else 0)) for e in elements)
        total += 2.718281828459045 ** score
        odds = [o + on[id(e)] * 2.718281828459045 ** score for o, e in zip(odds, elements)]
    for p, o in zip(mt.marginals(elements, weights)[0], odds):
        assert abs(p - o / total) < 1e-9


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", None), (3, "u", "", None), (None, "u", "<p", ""),
                                   (5, "u", "<div>" * 3000 + "word " * 50_000, "")], "page_id long, url string, html string, text string")
    got = mt.extracted(pages).collect()
    assert len(got) == 6 and all(r.text is not None for r in got)
    assert mt.extracted(pages.limit(0)).count() == 0


def test_url_filters(spark):
    """Made-up captures and lists."""
    rng, start = random.Random(3), datetime(2026, 1, 1)
    patterns = ["a.com", "www.a.com", "b.org", "www.a.com/shop", "www.a.com/shop/x", "com", "c.b.org"]
    entries = [(rng.choice(patterns), start + timedelta(days=i), rng.choice(uf.ACTIONS)) for i in range(120)]
    urls = ["https://www.a.com/shop/x/1?q=1", "http://WWW.A.com:80/shopping", "http://a.com", "https://u@c.b.org./", "b.org", None, ""]
    covers = [{"a.com", "www.a.com", "com", "www.a.com/shop", "www.a.com/shop/x"}, {"a.com", "www.a.com", "com"}, {"a.com", "com"},
              {"b.org", "c.b.org"}, set(), set(), set()]
    captures = [(i, urls[i % 7], start + timedelta(days=rng.randrange(-3, 130))) for i in range(140)] + [(999, urls[0], None)]
    got = uf.judged(spark.createDataFrame(captures + captures[:3], "page_id long, url string, fetched_at timestamp"),
                    spark.createDataFrame(entries + [(None, start, "block"), ("a.com", None, "block"), ("a.com", start, "?")],
                                          "pattern string, dated timestamp, action string")).collect()
    assert len(got) == len(captures)
    for r in got:
        latest = {}
        for pattern, dated, action in entries:
            if r.fetched_at and dated <= r.fetched_at and pattern in covers[r.page_id % 7]:
                latest[pattern] = action
        active = [p for p, a in latest.items() if a != "remove"] if r.page_id != 999 else []
        best = max(active, key=len, default=None)
        assert (r.pattern, r.action, r.blocked) == (best, latest.get(best), latest.get(best) == "block")
