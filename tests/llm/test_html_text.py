"""The main text of made-up pages of several layouts."""

import pytest

from amity.llm.html_text import extract_text, main_text

TITLE = "A day by the r&iacute;ver"
WORDS = "It rained all morning, and the water rose until noon, when the <a href='/m'>mill</a> had to close."
BODY = f"<p>{WORDS}</p><p>Nobody&nbsp;was  hurt.<br>Everybody\nwent home.</p><blockquote>{WORDS}</blockquote><ul><li>Rain<li>Wind</ul><p>The end.</p>"
PLAIN = WORDS.replace("<a href='/m'>", "").replace("</a>", "")
WANT = "\n\n".join(["A day by the ríver", PLAIN, "Nobody was hurt. Everybody went home.", PLAIN, "Rain", "Wind", "The end."])
LINKS = "<ul>" + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(8)) + "</ul>"
COMMENT = "<p>I was there and saw it all. The writer has forgotten to say how cold it was, and that the ferry never came back for us.</p>"

LAYOUTS = {
    "marked article": f"<header>My site</header><nav>{LINKS}</nav><article><h1>{TITLE}</h1>{BODY}</article><aside>{COMMENT}</aside><footer>1999</footer>",
    "only classes": f"<div class='top-menu'>{LINKS}</div><div class='c1'><h1>{TITLE}</h1>{BODY}</div><div class='sidebar'>{COMMENT}</div>"
                    f"<div id='cookieNotice'>{COMMENT}</div><div class=ad>{COMMENT}</div>",
    "no names": f"<div>{LINKS}</div><div><h1>{TITLE}</h1><div>{BODY}</div></div><div>{LINKS}</div><div>&copy; me</div>",
    "comments of readers": f"<body class='comments-open has-sidebar'><div><h1>{TITLE}</h1>{BODY}</div>"
                           f"<section id='comments'>{''.join(f'<article>{COMMENT}</article>' for _ in range(9))}</section>",
    "comments inside": f"<main><article class='post with-comments'><h1>{TITLE}</h1>{BODY}<div class='comment-list'>{COMMENT * 9}</div></article></main>",
    "forms and scripts": f"<script>if (a<b) '</p>'</script><style>p>b{{}}</style><article><h1>{TITLE}</h1><!-- <p>no</p> -->{BODY}"
                         f"<form>{COMMENT}<input value='>'></form><noscript>{COMMENT}</noscript></article>",
    "layout named after a sidebar": f"<div class='sidebar-left'><div>{LINKS}</div><article><h1>{TITLE}</h1>{BODY}</article></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_keeps_the_whole_article_and_nothing_else(layout):
    assert main_text(f"<!DOCTYPE html><title>Site</title>{LAYOUTS[layout]}") == WANT


def test_tags_that_are_left_open_or_cut_off():
    assert main_text("<article><h1>One<p><b>Two<br><p>Three &lt;b&gt; < 4</i></article><p>Five <a hre") == "One\n\nTwo\n\nThree <b> < 4"
    assert main_text("plain words &amp; no tags") == "plain words & no tags"
    assert main_text("<script>never closed <p>text") == main_text("") == main_text(None) == main_text("<p> </p>") == ""


@pytest.mark.parametrize("part", ["<a ", "<", "</", "<!--", '<a b="', "<div>", "<p><b>", "<td>", "&"])
def test_time_grows_with_the_page_only(part):
    main_text(part * 20_000)  # a square of this takes minutes


def test_adds_the_text_to_any_table(spark):
    pages = spark.createDataFrame([(1, "<p>a b</p>", "x"), (1, None, "y"), (None, "<p>a b</p>", None)], "page_id long, html string, `te.xt` string")
    assert sorted(map(tuple, extract_text(pages).select("page_id", "text").collect()), key=str) == [(1, ""), (1, "a b"), (None, "a b")]
    assert extract_text(pages.where("false")).count() == 0
