"""Test that articles are extracted intact from pages rendered with synthetic site templates."""

import pytest

from casetide.llm.html_extraction import extract_articles
from casetide.llm.html_slots import TokenRole, Slots, prune_template
from casetide.llm.html_tokens import parse_page
from tests.comparison import assert_same_rows
from tests.llm.made_up import with_conflicting_columns, words

SCHEMA = "page_id BIGINT, url STRING, html STRING"

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
    "<div class='ad-slot'>{advert}</div><footer>{advert}</footer></article><section id=comments>{comments}</section>"
    "</main><aside><p>{advert}<p>{terms}</aside><form>Name <input></form>",
    "named": "<body class=has-sidebar><div class='page with-sidebar'><div id=topMenu>{menu}</div><div class=post>"
    "<h1>{title}</h1><div class=entry>{body}</div></div><div class=comment-list>{comments}</div></div>",
    "meaningless": "<div class=x1>{menu}</div><div class=x2><p>{terms}<p>{terms}</div><div class=qq><h2>{title}</h2>"
    "<p>Sign up for our weekly letter.</p>{body}</div><div class=zz>{comments}</div><div class=yy>{advert}</div>",
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{body}<div><h3>Replies</h3>{comments}</div></div><div>{terms}</div>",
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<br>Call us<tr><td>Since 1999</table>",
    "modifiers": "<div class='content has-sidebar'><article class='post category-social'><h2>{title}</h2>{body}"
    "</article><div class=sidebar>{teasers}</div></div><footer>{terms}</footer>",
    "headed": "<div id=header><h1>Site</h1>{menu}</div><div class=post><div class=entry-header><h1>{title}</h1></div>"
    "<div class=entry-content>{body}</div></div>",
    "comments-inside": "<article><h1>{title}</h1>{body}<div class=k><h3>Readers say</h3>{comments}</div></article>",
    "comments-behind": "<div><h1>{title}</h1>{body}<h3>Your comments</h3><p>{advert}</p></div>",
    "labelled-advert": "<div><h1>{title}</h1>{opening}<div class=z><p>Paid for</p><p>{advert}</p></div>{rest}</div>",
    "linked-advert": "<article><h1>{title}</h1>{body}<div class=z><a href=x>{advert}</a></div></article>",
    "bare-advert": "<div class=b><h1>{title}</h1>{opening}<div class=z>{advert}</div>{rest}</div>",
    "divided": "<div>{menu}</div><div><h1>{title}</h1><div>{opening}</div><div class=ad>{advert}</div><div>{rest}</div>"
    "</div><div>{terms}</div>",
    "teasers-first": "<h1>{title}</h1><div class=s>{teasers}</div><div class=b>{body}</div>",
    "standfirst": "<article><div><h1><a href=x>{title}</a></h1></div><div class=a>{opening}</div>{rest}</article>",
    "recipe": "<article><h1>{title}</h1><div class=a><h2>Take</h2>{opening}</div>"
    "<div class=b><h2>Then</h2>{rest}</div></article>",
}


def generate_text(seed, word_count):
    return " ".join(words(seed, word_count))


def render_page(layout, seed):
    """Return a page's HTML in the given layout and its expected article text."""
    title = generate_text(seed, 5)
    paragraphs = [generate_text(100 * seed + n, 40) for n in range(2 + seed % 4)]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        opening=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
        teasers="".join(
            f"<div><a href=x>{generate_text(seed + n, 4)}</a><p>{generate_text(n - seed, 15)}</div>"
            for n in (40, 80)
        ),
        menu="<ul>"
        + "".join(f"<li><a href='/{word}'>{word}</a>" for word in words(seed + 1, 6))
        + "</ul>",
        advert=generate_text(seed + 2, 12),
        terms=generate_text(0, 150),
        comments="".join(
            f"<div><b>{generate_text(n, 1)}</b><p>{generate_text(-seed - n, 30)}</p></div>"
            for n in range(seed % 7)
        ),
    )
    return html, " ".join([title, *paragraphs])


def test_extracts_exact_article_from_every_layout(spark):
    pages = {
        (layout, seed): render_page(layout, seed)
        for layout in LAYOUTS
        for seed in range(1, 13)
    }
    rows = [
        (n, f"https://{host}.example/{n}", html)
        for (host, n), (html, _) in pages.items()
    ]
    expected = [(*row[:2], article) for row, (_, article) in zip(rows, pages.values())]
    assert_same_rows(extract_articles(spark.createDataFrame(rows, SCHEMA)), expected)


def test_extraction_requires_template_for_non_semantic_class_names():
    html, article = render_page("meaningless", 1)
    assert Slots(parse_page(html)).article({}) != article


def test_prune_template_drops_out_of_order_and_interleaved_classes():
    token_classes = {
        "outer": [1, 2, 3],
        "inner": [4, 5],
        "crossing": [6, 7],
        "reversed": [8, 9],
    }
    template = {
        token: TokenRole(class_id, rank, len(tokens), 0)
        for class_id, tokens in enumerate(token_classes.values())
        for rank, token in enumerate(tokens)
    }
    assert set(prune_template([1, 4, 0, 5, 4, 5, 6, 2, 7, 9, 8, 3], template)) == {
        1,
        2,
        3,
        4,
        5,
    }


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  text\n", "plain text"),
        (
            "<article><p>a<b>b</b> &amp;lt; &#233;&#x1F600;&nbsp; c<br>d<P>e</article>",
            "ab &lt; é\U0001f600 c d e",
        ),
        (
            "<title>t</title><script>x='</p><p>y'</script><!-- <p>no --><p title='a>b'>1 < 2 <style>p{}</style>",
            "1 < 2",
        ),
        (
            "<article><p>see <a href=x>this</a> <span class=ad>buy</span> now</div></p><p hidden>no<p",
            "see this now",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table><article>reply</article>",
            "a b c d e",
        ),
        (
            "<div><h1>a</h1><section><h2>b</h2><p>c c</section><section><h2>d</h2><p>e</section></div>",
            "a b c c d e",
        ),
        ("<nav><a>only</a> furniture</nav><footer>here</footer>", ""),
        pytest.param(
            "<div>" * 5_000 + "deep &#" + "9" * 5_000 + ";", "deep \ufffd", id="deep"
        ),
        pytest.param("text" + "<a x='" * 50_000, "text", id="unclosed"),
    ],
)
def test_extracts_single_page_without_template(html, text):
    assert Slots(parse_page(html)).article({}) == text


def test_handles_edge_case_pages_and_host_with_only_duplicates(spark):
    html, article = render_page("semantic", 3)
    long_text = " ".join(generate_text(n, 50) for n in range(4_000))
    long_html = "<article>" + "".join(
        f"<p>{generate_text(n, 50)}" for n in range(4_000)
    )
    edge_case_rows = [
        (1, None, None),
        (None, "", ""),
        (2, "not a url", "<"),
        (3, None, long_html),
    ]
    rows = edge_case_rows + [(4, "http://same.example/", html)] * 9
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    expected_texts = ["", "", "<", long_text, *[article] * 9]
    assert_same_rows(
        extract_articles(pages_df),
        [(*row[:2], text) for row, text in zip(rows, expected_texts)],
    )
    assert extract_articles(pages_df.limit(0)).collect() == []
