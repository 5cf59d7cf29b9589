"""URL rules, page text and preference pairs on made-up rows."""

import itertools
import random

from tickerbook.llm.dom import parse
from tickerbook.llm.extraction import extract, main_text
from tickerbook.llm.layout import Tree, layout, match
from tickerbook.llm.preferences import conversations, format_preferences
from tickerbook.llm.urls import ALLOW, BLOCK, Rule, judge_urls

RULES = [Rule(ALLOW, "org"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "example.org", "/en/1"), Rule(ALLOW, "com", "/fr/"), Rule(BLOCK, "com", "/de/")]


def test_url_rules(spark):
    cases = {
        "http://A.Example.ORG/es/x?q=1": ("a.example.org", "/es/x", "example.org/es/", BLOCK),
        "http://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", BLOCK),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "x://y.com/FR/": ("y.com", "/FR/", None, None),
        "https://y.com/fr/a://b/c": ("y.com", "/fr/a://b/c", "com/fr/", ALLOW),
        "https://y.com/de/": ("y.com", "/de/", "com/de/", BLOCK),
        "http://com?x=/fr/": ("com", "", None, None),
        "no address": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    urls = list(cases)
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    for r in judge_urls(pages, RULES).collect():
        host, path, rule, verdict = cases[urls[r.page_id]]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ((verdict,) if verdict else (ALLOW, BLOCK))
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {ALLOW}


def test_trees_learn_from_labelled_urls(spark):
    rng = random.Random(1)
    url = lambda bad: f"http://h{rng.randrange(99)}.net/{'/'.join(str(rng.randrange(10**9)) if bad else 'story' for _ in range(3))}?id={rng.randrange(9)}"
    rows = [(i, url(i % 2), i % 2) for i in range(600)]
    labelled = spark.createDataFrame([r[1:] for r in rows[:400]], "url string, blocked int")
    found = judge_urls(spark.createDataFrame(rows[400:], "page_id long, url string, own int"), [], labelled).collect()
    assert sum(r.verdict == (BLOCK if r.page_id % 2 else ALLOW) for r in found) > 190


def test_pages_without_a_rule_are_judged_by_their_sites(spark):
    rng = random.Random(4)
    # made-up hosts; one site holds a third of all pages
    bad = ["m.lucky-casino.example.com", "free-bets.example.net", "best-pills.example.com"]
    good = ["news.example.com"] * 4 + [f"{a}.example.{b}" for a in ("story", "betty", "m.garden", "www.adsorb", "daily-mail") for b in ("com", "net")]
    hosts = [rng.choice(bad if i % 10 == 0 else good) for i in range(900)] + ["casino.org", "once.example.com"]
    pages = spark.createDataFrame([(i, f"http://{h}/en/{rng.randrange(999)}?page=2") for i, h in enumerate(hosts)], "page_id long, url string")
    found = judge_urls(pages, [Rule(ALLOW, "org")]).collect()
    assert len(found) == len(hosts)
    assert {r.host for r in found if r.verdict == BLOCK} == set(bad)


#: A made-up page with everything that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div><!-- x > y -->
<article><h1>Fish &amp; chips</h1><p>One <b>bold</b>\n  word&nbsp;here<br>and on<p>Two &lt;tags&gt;<![foo[x]><ul><li>a<li>b</ul><form><p>Mail<input></form>
<aside>See also</aside><section id="comments"><p>First!</p></section></article><div class='ad'>Buy</div><footer>&copy; me</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "Fish & chips\n\nOne bold word here and on\n\nTwo <tags>\n\na\n\nb"
    assert [main_text(x) for x in ("", "<p>", "<script>x", "plain", "a < b", "<p title='")] == ["", "", "", "plain", "a < b", "<p title='"]


def test_names_of_wrappers_dont_hide_the_article():
    story = "<h1>Title</h1><p>Story</p>"
    for page in (
        f'<div class="content has-sidebar">{story}</div>',
        f'<div id="main" class="no-comments">{story}</div>',
        '<div class="article-header"><h1>Title</h1></div><p>Story</p>',
        f'<div class="widget"><article>{story}<div class="comments">First!</div></article></div>',
        f'<div class="widget"><main>{story}</main><div class="related"><article>Other</article></div></div>',
        f'<article>{story}</article><div class="sidebar"><article>Other</article></div>',
        '<article><div class="header"><h1>Title</h1></div><p>Story</p></article>',
    ):
        assert main_text(f"<body>{page}</body>") == "Title\n\nStory", page
    assert main_text('<div class="widget"><div class="x"><p>Story</p></div></div>', place="/div.widget/div.x") == "Story"


def test_template_of_a_host_goes(spark):
    rng = random.Random(6)
    words = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    bodies = [(words(30), words(50)) for _ in range(12)]
    page = "<body><div class=x><p>Welcome to our site</p></div><div class=story><p>{}</p><p>Read on below</p><p>{}</p></div><div class=y><p>All rights reserved</p></div></body>"
    rows = [(i, f"http://a.net/{i}", page.format(*b), 1) for i, b in enumerate(bodies)]
    rows += [(20, "http://b.net", PAGE, 1), (21, None, None, 1), (22, "http://a.net/", "", 1), (20, "http://b.net", "<p>again", 1)]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert all(texts[i] == "\n\n".join(b) for i, b in enumerate(bodies))
    assert texts[21] == texts[22] == ""
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_rare_layouts_of_a_large_host_are_learned(spark):
    # made-up pages: every tenth has another layout and a notice of its own
    rng = random.Random(8)
    words = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    bodies = [[words(30), words(40)] for _ in range(100)]
    usual = "<body><div class=story><p>{}</p><p>{}</p></div><div class=end><p>All rights reserved</p></div></body>"
    rare = "<body><div class=x><p>This page has moved here</p></div><div class=report><p>{}</p><p>{}</p><p>Printed version</p></div></body>"
    rows = [(i, f"http://a.net/{i}", (usual if i % 10 else rare).format(*b)) for i, b in enumerate(bodies)]
    texts = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: "\n\n".join(b) for i, b in enumerate(bodies)}


def test_headings_that_all_articles_have_stay(spark):
    rng = random.Random(9)
    words = lambda n: " ".join(f"w{rng.randrange(9999)}" for _ in range(n))
    bodies = [[words(30), words(40)] for _ in range(10)]
    for element in ("article", "div"):
        page = f"<body><h1>Our site</h1><{element} class=story><h2>Summary</h2><p>{{}}</p><h2>Details</h2><p>{{}}</p><p>Subscribe to our letter</p></{element}></body>"
        rows = [(i, f"http://a.net/{i}", page.format(*b)) for i, b in enumerate(bodies)]
        texts = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
        assert texts == {i: f"Summary\n\n{a}\n\nDetails\n\n{b}" for i, (a, b) in enumerate(bodies)}


def test_tree_matching_finds_as_many_elements_as_brute_force():
    def made_up_tree(rng, n):
        lines = ["-1 "]
        for i in range(1, n):
            lines.append(f"{rng.randrange(i)} {rng.choice('ab')}")
        return Tree("\n".join(lines))

    def most(one, two, x, y):
        """Tries every ordered choice of children."""
        a, b = one.below[x], two.below[y]
        best = 0
        for k in range(1, min(len(a), len(b)) + 1):
            for left in itertools.combinations(a, k):
                for right in itertools.combinations(b, k):
                    if all(one.name[i] == two.name[j] for i, j in zip(left, right, strict=True)):
                        best = max(best, sum(most(one, two, i, j) for i, j in zip(left, right, strict=True)))
        return 1 + best

    rng = random.Random(5)
    for _ in range(80):
        one, two = made_up_tree(rng, rng.randrange(1, 10)), made_up_tree(rng, rng.randrange(1, 10))
        found = {x: y for x, y in enumerate(match(one, two)) if y >= 0}
        assert len(found) == len(set(found.values())) == most(one, two, 0, 0)
        assert all(one.name[x] == two.name[y] and (x == 0 or found[one.parent[x]] == two.parent[y]) for x, y in found.items())


def test_layouts_count_equal_neighbours_once():
    few, many = (parse(f"<body><ul>{'<li><p>y</p></li>' * n}</ul><p class=end>z</body>") for n in (1, 7))
    assert layout(few)[0] == layout(many)[0] == "-1 \n0 body\n1 ul\n1 p.end\n2 li\n4 p"
    assert sorted(layout(many)[1].values()) == [3] + [5] * 7
    assert layout(parse("<div>" * 5000 + "deep"))[0].count("\n") == 5000


def test_copies_of_one_page_keep_their_text(spark):
    rows = [(i, "http://a.net/", "<body><p>The same story on every page</p></body>") for i in range(9)]
    assert {r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()} == {"The same story on every page"}


def test_preference_pairs(spark):
    # made-up turns
    talks = [
        ([("user", "hi"), ("assistant", "yes"), ("user", "more"), ("assistant", "good")], [("user", "hi"), ("assistant", "yes"), ("user", "more"), ("assistant", "bad")]),
        ([("user", "hi")], [("user", "hi")]),
        ([("user", "a"), ("assistant", None)], [("user", "b")]),
        (None, [("assistant", "x")]),
        ([("user", "a")], [("user", "a"), ("assistant", "tail")]),
    ]
    turns = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame([(i, c, r, "x") for i, (c, r) in enumerate(talks)], f"pair_id long, chosen {turns}, rejected {turns}, prompt string")
    show = lambda ts: "".join(f"<|im_start|>{r}\n{t or ''}<|im_end|>\n" for r, t in ts)
    for row in format_preferences(pairs).collect():
        chosen, rejected = (x or [] for x in talks[row.pair_id])
        n = next((i for i, (a, b) in enumerate(zip(chosen, rejected, strict=False)) if a != b), min(len(chosen), len(rejected)))
        assert (row.n_common, row.prompt, row.chosen, row.rejected) == (n, show(chosen[:n]), show(chosen[n:]), show(rejected[n:]))
        learned = [row.rejected[s.start : s.start + s.length] for s in row.rejected_spans]
        assert learned == [f"{t or ''}<|im_end|>\n" for r, t in rejected[n:] if r == "assistant"]


def test_conversations_are_ordered(spark):
    rows = [(1, 2, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, 10, None, None), (2, None, "user", "x")]
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found == {1: [("user", "a"), ("assistant", "b"), ("", "")], 2: [("user", "x")]}
