import random

import pytest

from storepulse.llm.html_text import blocks, main_text

RNG = random.Random(6)
prose = lambda n: " ".join(RNG.choice(["alpha", "beta", "gamma", "delta"]) + str(RNG.randrange(999)) for _ in range(n))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><h1>A &amp; B</h1><p>one\n two<br>three<p>four</article><footer>f", "A & B\n\none two three\n\nfour"),
        ("<nav>menu</nav><div class='ad'>buy</div><main><header>Title</header><p>x<b>y</b>z</p><aside>no</aside></main>", "Title\n\nxyz"),
        ('<script>var t="</p><article>no</article>";</script><article title="a>b">yes<form>name</form></article>', "yes"),
        ("<article>text<div id=comments><article class=comment>reader</article></div> more</article>", "text\n\nmore"),
        ('<body class="single-post has-sidebar"><article>whole</article><div class="sidebar">no</div></body>', "whole"),
        ("<article><p class=share-price>up</p><p id=related-work>more</p><p class='notice'>mind</p><div class='big ad'>buy</div></article>", "up\n\nmore\n\nmind"),
        ("<div class=menu><a>Home</a><article>held</article></div><div class=related><p>other</p></div>", "held"),
        ("<main>text</main><div class=related><article>teaser</article></div>", "text"),
        ("<article>1 &lt;b&gt; 2 &#233; &nbsp; 3<!-- x > y --> 4</article>", "1 <b> 2 é 3 4"),
        ("<article>broken <a href='x>link</a> \" end</article>", None),
        (None, ""),
        ("", ""),
        ("<", "<"),
    ],
)
def test_blocks_of_a_page(spark, page, text):
    found = blocks(page)
    got = "\n\n".join(t for p, t in found if p == "main") or "\n\n".join(t for p, t in found if p == "open")
    assert text is None or got == text


def test_what_markup_leaves_open_is_compared_across_the_host(spark):
    legal, teaser = prose(30), prose(30)
    texts = {i: prose(60) for i in range(12)}
    rows = [(i, f"http://h{i % 2}.example/{i}", f"<div>{legal}</div><p>{t}</p><p>{t}</p><p>{teaser if i == 5 else ''}</p>") for i, t in texts.items()]
    rows += [(20, "http://h0.example/a", f"<article>{legal}</article><div>{teaser}</div>"), (21, None, f"<p>{legal}</p>"), (22, "x", None), (23, "http://h1.example", "<p>" + "long " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS ranges")
    got = {r.page_id: r for r in main_text(pages).collect()}
    for i, t in texts.items():
        assert got[i].text == f"{t}\n\n{t}" + (f"\n\n{teaser}" if i == 5 else "")  # the teaser is on another host
    assert got[20].text == got[21].text == legal and got[22].text == "" and got[23].n_chars == 499_999


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
