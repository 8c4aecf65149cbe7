"""Labelled example pages from which the main-text model learns.

Each layout is the skeleton of a kind of web page.  Elements marked ``data-main`` hold main text with all below them,
except what is marked ``data-not``.  ``$`` stands for a sentence and ``*`` for a few words; both are filled with
made-up words, so only structure, names and amounts of text can be learnt.
"""

from __future__ import annotations

import random

NAV = "<nav><ul><li><a href=x>*</a></li><li><a href=x>*</a></li><li><a href=x>*</a></li></ul></nav>"
FOOT = "<footer><p>* $</p><ul><li><a href=x>*</a></li></ul></footer>"

LAYOUTS = [
    NAV + "<div class=ad>$</div><article data-main><h1>*</h1><p>$$$</p><p>$</p><p>$$</p></article>" + FOOT,
    NAV + "<div class='ad banner'>$$</div><article data-main><h1>*</h1><p>*</p></article><footer>* $</footer>",
    f"<header><div class=logo>*</div>{NAV}</header><main data-main><h1>*</h1><p>$$</p><h2>*</h2><p>$$$</p><ul><li>$</li><li>*</li>"
    "</ul><aside data-not><h3>*</h3><p>$</p></aside><p>$$</p></main>" + FOOT,
    "<div id=header><h2>*</h2><div id=menu><a href=x>*</a> <a href=x>*</a></div></div><div id=wrap><div id=content class=post data-main>"
    "<h1>*</h1><p>$$$</p><blockquote>$$</blockquote><p>$$</p><div class=share data-not><a href=x>*</a></div></div><div id=sidebar><h3>*</h3>"
    "<ul><li><a href=x>*</a></li></ul><p>$</p></div></div><div id=footer><p>$</p></div>",
    "<div class=cookie-notice><p>$$</p><button>*</button></div><div class=page><div class=breadcrumb><a href=x>*</a></div>"
    "<div class=entry-content data-main><h1>*</h1><div>$$$</div><div>$$</div><pre>$</pre></div><section class=comments id=comments><h3>*</h3>"
    "<div class=comment><p>$$</p></div><div class=comment><p>$</p></div><form><label>*</label><p>$</p></form></section></div>" + FOOT,
    "<table><tr><td class=menu><a href=x>*</a><a href=x>*</a></td><td class=text data-main><h1>*</h1><p>$$$</p><p>$$</p></td>"
    "<td class=right><p><a href=x>*</a></p><p>*</p></td></tr></table><div class=copyright>$</div>",
    NAV + "<article class=story data-main><header><h1>*</h1></header><p>$$</p><figure><figcaption>$</figcaption></figure>"
    "<div class='advert promo' data-not><p>$$</p></div><p>$$$</p><table><tr><th>*</th><td>*</td></tr><tr><td>*</td><td>*</td></tr></table>"
    "<p>$</p></article><section class=related><h2>*</h2><ul><li><a href=x>$</a></li><li><a href=x>$</a></li></ul></section>" + FOOT,
    "<header><h1>*</h1><p>$</p></header><section role=main data-main><h2>*</h2><p>$$$</p><ol><li>$$</li><li>$</li></ol><p>$$</p></section>"
    "<aside class=newsletter><h3>*</h3><p>$$</p><form><p>*</p></form></aside>" + FOOT,
    "<div class=top-bar><p>$</p></div><div class=container><div class=article-body data-main><p>$$</p><p>$$$</p><h3>*</h3><p>$$</p></div>"
    "<div class=widget><p>$</p><ul><li><a href=x>*</a></li></ul></div></div><ol class=commentlist><li><p>$$$</p></li><li><p>$$</p></li></ol>",
    "<div role=navigation><a href=x>*</a><a href=x>*</a></div><div data-main><h1>*</h1><p>$$$</p><p>$$$</p><p>$$</p></div><div role=contentinfo>$</div>",
    "<div role=alert><p>$$</p></div><main><article data-main><h1>*</h1><section><h2>*</h2><p>$$$</p></section><section><h2>*</h2><p>$$</p><dl><dt>*</dt>"
    "<dd>$</dd></dl></section></article><article class=comment><p>$$</p></article><div class=responses><p>$$$</p></div></main>" + FOOT,
    "<div data-main><p>$$$</p><p>$$</p><p>$</p></div><form class=search><p>*</p></form>",
    "<article data-main><h1>*</h1><p>$$$</p><footer data-not><p>*</p></footer><nav data-not><a href=x>*</a><a href=x>*</a></nav></article>"
    "<div class=sponsored><h4>*</h4><p>$$</p></div><div class=popup><p>$$</p></div>",
]
LAYOUTS += [
    NAV + "<main data-main><h1>*</h1><p>$$$</p><p>$$</p><p>$</p></main>" + FOOT,
    "<header><a href=x>*</a></header><main><div class=content data-main><h1>*</h1><div>$$$</div><div>$$</div></div></main>" + FOOT,
]


def filled(layout: str, rng: random.Random) -> str:
    """The layout as a page, each placeholder filled with made-up words."""
    words = lambda n: " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    return "<html><body>" + "".join(
        words(rng.randrange(6, 26)).capitalize() + ". " if c == "$" else words(rng.randrange(1, 4)) if c == "*" else c
        for c in layout) + "</body></html>"
