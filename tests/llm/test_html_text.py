"""Main text of small made-up pages of several layouts."""

import json
import random

from tidemark.llm import html_text

NAV = '<nav><ul><li><a href="/a">A{0}</a></li><li>B</li></ul></nav>'
ARTICLE = ('<!DOCTYPE html><html><head><title>t</title><script>var t="</p>";</script></head><body>' + NAV +
           '<!-- x > y --><div class="ad">buy {0}</div><article><h1>Head {0}</h1><p><b>One &amp;&amp; two<br>three<p>Next \n <i>it</i>em</p>'
           '<ul><li>l1<li>l2</ul><div class="comments"><p>nice!</p></div><form>f<input></form></article><footer>&copy; {0}</footer></body></html>')
WANT = "Head {0}\n\nOne && two three\n\nNext item\n\nl1\n\nl2"
PLAIN = ('<html><body><div id="menu">m</div><div>Our motto</div><div class="text"><p>Story {0}</p><p>More of {0}</p></div>'
         '<div class=sidebar>s</div><div class="cookie-notice">c</div></body></html>')


def test_layouts(spark):
    rows = [(i, f"http://one.example/{i}", ARTICLE.format(i), "x") for i in range(20)]
    rows += [(100 + i, f"http://two.example/{i}", PLAIN.format(i), "x") for i in range(20)]
    rows += [(200, None, "<p>a</p>", "x"), (201, "no url", None, "x"), (202, "http://one.example/", "", "x"), (None, "http://three.example", "text < 3 only", "x"),
             (203, "http://one.example/odd", "<table><tr><td>1<td>2</table><p>" + "long " * 50_000, "x"), (0, rows[0][1], rows[0][2], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(4)
    got = html_text.extract_main_text(pages).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    for i in range(20):
        assert texts[i] == WANT.format(i)
        assert texts[100 + i] == f"Story {i}\n\nMore of {i}"  # the motto is on every page of the host
    assert texts[200] == "a" and texts[201] == "" and texts[202] == "" and texts[None] == "text < 3 only"
    assert texts[203] == "1\n\n2\n\n" + ("long " * 50_000).strip()
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_wrapper_matches_every_page_it_was_inferred_from():
    pages = ["<h1>a</h1>" + "<p>x</p>" * n + "<h2>b</h2><p>y</p>" * m + "<table><tr><td>1</td></tr></table>" * (n % 2) for n in range(4) for m in range(4)]
    wrapper = None
    for p in pages:
        one = html_text.infer(html_text.tokens(p))
        wrapper = one if wrapper is None else html_text.fold(html_text.align(wrapper, one))
    pattern, symbols = html_text.compile_wrapper(wrapper)
    for p in pages:
        assert pattern.fullmatch("".join(symbols[s] for s, _ in html_text.tokens(p)))


def test_stepwise_match_is_that_of_the_regular_expression():
    """Random wrappers made up for the test, on pages that they match and on others."""
    rng = random.Random(4)

    def items(depth: int) -> list:
        return [[rng.random() < 0.4, items(depth - 1) if depth and rng.random() < 0.4 else rng.choice(["p", "#m", "#n", "#x"]),
                 rng.choice([None, "Menu"]), rng.choice([1, 3])] for _ in range(rng.randint(1, 3))]

    def page(items: list) -> list[str]:
        return [s for optional, what, *_ in items if not optional or rng.random() < 0.6
                for _ in range(1 if isinstance(what, str) else rng.randint(1, 2)) for s in ([what] if isinstance(what, str) else page(what))]

    matched = 0
    for _ in range(2000):
        wrapper = items(2)
        symbols = page(wrapper)
        if rng.random() < 0.3:
            symbols.insert(rng.randint(0, len(symbols)), "p")
        pattern, chars = html_text.compile_wrapper(wrapper)
        match = pattern.fullmatch("".join(chars.get(s, " ") for s in symbols))
        want = match and sorted(a for a, _ in (match.spans("main") if "main" in pattern.groupindex else ()))
        assert html_text.match_steps(wrapper, symbols) == want, (wrapper, symbols)
        matched += match is not None
    assert 1000 < matched < 2000


def test_a_slow_match_still_decides(monkeypatch):
    """A page on which the regular expression runs out of time gets the text that it would have found."""
    class Slow:
        groupindex = {"main": 1}

        def fullmatch(self, *_, **__):
            raise TimeoutError

    monkeypatch.setattr(html_text, "_compiled", lambda wrapper: (Slow(), {}))
    block = lambda text: [[False, "div", None, 1], [False, "#n", text, 3], [False, "/div", None, 1]]
    assert html_text.main_text("<div>Menu</div><div>Story</div>", json.dumps(block("Menu") + block(None))) == "Story"
