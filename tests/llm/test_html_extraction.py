"""Tests for main-text extraction, using synthetic sites with known article content."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from headwater.llm.html_extraction import extract_main_text, infer_host_templates
from headwater.llm.html_pages import Page
from headwater.llm.html_templates import Template, extract_page_tokens
from tests.comparison import assert_rows_equal
from tests.llm.corpora import TextGenerator, add_conflicting_columns
from tests.rows import frame

PAGES = "page_id bigint, url string, html string"
TEXT_GENERATOR = TextGenerator(8)
NOTICE = TEXT_GENERATOR.text(400)
SHARED_LINE = "All rights reserved."
LAYOUTS = {
    "semantic": """<body><header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1></header>{body}<div class="ad">{ad}</div><section id="comments">{comments}
        </section></article><aside>{ad}</aside></main><form>Name <input></form><footer>{ad}""",
    "meaningless-names": """<body><div class="q1">{menu}</div><div class="zz"><p>{notice}</p></div>
        <div class="w"><div class="k" id="n{key}"><h1>{title}</h1>{body}<div class="u">Tell a friend
        </div></div><div class="v">{ad}</div></div><div class="t">{comments}</div></body>""",
    "comments-within": """<body><div class="k"><h1>{title}</h1>{body}<p>Sign up today.</p>
        {comments}</div><div class="v">{ad}</div></body>""",
    "no-names": """<body><div>{menu}</div><div>{notice}</div><div><h1>{title}</h1>{body}</div>
        <div>{ad}</div></body>""",
    "table": """<body><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{ad}</table>
        <center>{notice}</center>""",
    "divided": """<body><div class="m"><h1>{title}</h1><div class="part">{first}</div>
        <div class="y">{ad}</div><div class="part">{rest}</div></div></body>""",
    "insert": """<body><div class="m"><div class="post-header"><h1>{title}</h1></div>{first}
        <div class="y">{ad}</div>{rest}</div><div><article><p>{ad}</p></article></div></body>""",
    "line-breaks": """<body><div class="m"><h2>{title}</h2>{bare}</div>
        <div class="z"><h2>Responses</h2><ul>{remarks}</ul></div></body>""",
    "title-apart": """<body><div class="a"><h1>Site</h1></div><div class="b"><h1>{title}</h1></div>
        <div class="c">{body}</div><div class="d">{ad}</div></body>""",
}


def make_site_page(layout: str, page_id: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text."""
    title, lines = TEXT_GENERATOR.text(5), [
        TEXT_GENERATOR.text(30) for _ in range(1 + page_id % 4)
    ]
    lines += [SHARED_LINE] * (page_id % 3 == 0)
    comment = '<div class="r"><div class="who">{}</div><p>{}</p></div>'
    html = LAYOUTS[layout].format(
        key=page_id,
        title=title,
        body="".join(f"<p>{line}</p>" for line in lines),
        first=f"<p>{lines[0]}</p>",
        rest="".join(f"<p>{line}</p>" for line in lines[1:]),
        bare="<br>\n<br/>".join(lines),
        remarks="".join(f"<li>{TEXT_GENERATOR.text(50)}" for _ in range(page_id % 5)),
        menu="".join(
            f'<a href="/{word}">{word}</a> ' for word in TEXT_GENERATOR.words(5)
        ),
        ad=TEXT_GENERATOR.text(8),
        notice=NOTICE,
        comments="".join(
            comment.format(TEXT_GENERATOR.text(2), TEXT_GENERATOR.text(90))
            for _ in range(page_id % 5)
        ),
    )
    return html, "\n\n".join([title, *lines])


def extract_without_template(html: str) -> list[str]:
    return Template().main_blocks(Page(html))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_and_keeps_article(spark, layout):
    cases = [make_site_page(layout, i) for i in range(45)]
    pages_df = frame(
        PAGES, [(i, f"//a.example/{i}", case[0]) for i, case in enumerate(cases)]
    )
    result_df = extract_main_text(pages_df.repartition(3)).select("page_id", "text")
    assert_rows_equal(result_df, [(i, case[1]) for i, case in enumerate(cases)])


def test_template_applies_only_to_new_pages_from_same_host(spark, at_any_size):
    train_rows = [
        (i, "http://a.example/", make_site_page("meaningless-names", i)[0])
        for i in range(6)
    ]
    html, article = make_site_page("meaningless-names", 7)
    unseen_df = frame(
        PAGES, [(1, "https://me@A.example:8/x", html), (2, "http://b.example", html)]
    )
    result_df = extract_main_text(
        unseen_df, infer_host_templates(frame(PAGES, train_rows))
    )
    assert_rows_equal(
        result_df.select("page_id", "text"),
        [(1, article), (2, f"{article}\n\nTell a friend")],
    )


def make_single_host_pages(cases: list[tuple[str, str]]) -> DataFrame:
    return frame(
        PAGES, [(i, f"//a.example/{i}", case[0]) for i, case in enumerate(cases)]
    )


def assert_articles(result_df: DataFrame, cases: list[tuple[str, str]]) -> None:
    assert_rows_equal(
        result_df.select("page_id", "text"),
        [(i, case[1]) for i, case in enumerate(cases)],
    )


def test_infers_templates_for_small_sections_of_large_host(spark, at_any_size):
    cases = [make_site_page("comments-within", i) for i in range(400)]
    cases[:4] = [
        (html.replace("<p>Sign", "<div>Call us</div><p>Sign"), text)
        for html, text in cases[:4]
    ]
    html, article = make_site_page("comments-within", 1)
    html_with_quote = html.replace(
        "<p>Sign", "<blockquote>So it is</blockquote><p>Sign"
    )
    cases += [
        (html_with_quote.replace('"v">', f'"v">{n}'), f"{article}\n\nSo it is")
        for n in range(3)
    ]
    cases += [make_site_page("meaningless-names", i) for i in range(6)]
    assert_articles(extract_main_text(make_single_host_pages(cases)), cases)


def test_nested_section_templates_apply_to_new_pages(spark):
    def make_wrapped_page(layout: str, page_id: int) -> tuple[str, str]:
        html, article = make_site_page(layout, page_id)
        return html.replace("<body>", '<body><div class="other">'), article

    train_cases = [make_site_page("semantic", i) for i in range(150)]
    train_cases += [make_wrapped_page("divided", i) for i in range(30)]
    train_cases += [make_wrapped_page("meaningless-names", i) for i in range(6)]
    unseen_cases = [
        make_site_page("semantic", 7),
        make_wrapped_page("divided", 7),
        make_wrapped_page("meaningless-names", 7),
    ]
    templates = infer_host_templates(make_single_host_pages(train_cases), min_share=0.2)
    assert_articles(
        extract_main_text(make_single_host_pages(unseen_cases), templates), unseen_cases
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    duplicate_html = "<nav>{}</nav><div><h1>Same</h1><p>One story.</p></div>"
    duplicate_cases = [
        (duplicate_html.format(i), "Same\n\nOne story.") for i in range(30)
    ]
    unique_cases = [
        (f"<div><h1>T{n}</h1><p>Text {n}</p></div>", f"T{n}\n\nText {n}")
        for n in range(30)
    ]
    rows = [("//copies.example", *case) for case in duplicate_cases]
    rows += [("//mixed.example", *case) for case in duplicate_cases + unique_cases]
    result_df = extract_main_text(
        frame(PAGES, [(i, *row[:2]) for i, row in enumerate(rows)])
    )
    assert_rows_equal(
        result_df.select("page_id", "text"), [(i, row[2]) for i, row in enumerate(rows)]
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;amp; &#x1F600;\n  <b>b</b>c<br>d<p>1 < 2",
            ["a &amp; 😀 bc d", "1 < 2"],
        ),
        (
            '<script>"</p><p>no"</script><!-- <p>no --><p title="a>b">yes<style>p{}',
            ["yes"],
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</table></article>",
            list("abcde"),
        ),
        (
            "<div><section><p>aa</section><section><h2>b</h2><p>c</section></div>",
            ["aa", "b", "c"],
        ),
        ("<p>a<span hidden>x<span>y</span></span><button>z</button> b", ["a b"]),
        ('<form><div class="has-sidebar"><h1>a</h1><p>b</p></div></form>', ["a", "b"]),
        (
            "<nav><p>never closed<article><p>the whole long story",
            ["the whole long story"],
        ),
        ("<article></article><div>elsewhere</div>", []),
        ("plain text", ["plain text"]),
    ],
)
def test_falls_back_to_markup_without_template(html, blocks):
    assert extract_without_template(html) == blocks


@pytest.mark.parametrize(
    "noise",
    [
        "<p hidden>x",
        '<ul><li style="display:none">x<ul><li>y</ul></ul>',
        "<div><span hidden>x</div>",
        "<nav><button>x</nav>",
        "<div hidden><div>x</div></b>y</div>",
        '<div STYLE="DISPLAY: NONE">x</div>',
        "<!-->",
        "<!-- x --!>",
        "</ x>",
        "<script>x</script y>",
        "<svg><title/></svg>",
        '<iframe src="x"/>',
        '<span class="wide ad">x</span>',
        "<site-footer><p>x</site-footer>",
    ],
)
def test_skips_non_content_markup_without_truncating_article(noise):
    assert extract_without_template(f"<article><p>a</p>{noise}<p>b</p></article>") == [
        "a",
        "b",
    ]


def test_hidden_item_is_implicitly_closed_by_next_sibling():
    html = "<article><ul><li hidden>x<li>a</ul><table><tr hidden><td>y<tr><td>b"
    assert extract_without_template(html) == ["a", "b"]


@pytest.mark.parametrize(
    "wrapper",
    [
        '<body style="display:none"><article>{}</article>',
        '<main><article class="post has-comments">{}</article></main>',
        '<body class="has-sidebar"><div class="content-sidebar-wrap"><article>{}</article></div>',
    ],
)
def test_keeps_short_article_regardless_of_wrapper_attributes(wrapper):
    html = wrapper.format("<h1>a</h1><p>b</p>") + f"<footer>{NOTICE}</footer>"
    assert extract_without_template(html) == ["a", "b"]


def test_character_references_of_any_length_are_decoded():
    assert extract_without_template(f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#0;") == [
        "A \ufffd \ufffd"
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <div <td> </div> <a> <h1> <!-- x " = &#'.split()
        )
    )
)
def test_handles_malformed_html(fragments):
    page = Page("".join(fragments))
    assert len(extract_page_tokens(page)) <= len(page.elements) + len(page.blocks)
    assert set(Template().main_blocks(page)) <= {block.text for block in page.blocks}


def test_handles_edge_case_rows_and_empty_input(spark):
    nested_html = "<div>" * 20_000 + "<p>é</p>" * 20_000
    rows = [
        (1, None, None),
        (2, "no url", ""),
        (None, "http://", "<p>x"),
        (3, "//a", nested_html),
    ] * 3
    result_df = extract_main_text(add_conflicting_columns(frame(PAGES, rows))).drop(
        "text"
    )
    sizes = [0, 0, 1, 59_998] * 3
    assert_rows_equal(result_df, [(*row[:2], size) for row, size in zip(rows, sizes)])
    assert extract_main_text(frame(PAGES, [])).isEmpty()
