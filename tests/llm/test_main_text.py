from random import Random
from time import process_time

import pytest

from shelfworks.llm.main_text import extract_main_text, main_text
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_executed_plan
from tests.llm.corpora import generate_text, with_conflicting_columns

RNG = Random(1)
BLOCKS = [generate_text(RNG, num_words) for num_words in (2, 60, 1, 1, 1, 1, 45, 1)]
BOILERPLATE_TEXT = generate_text(RNG, 70)
MENU = "<ul>" + "<li><a href='/a?b>c'>Home page</a>" * 12 + "</ul>"

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>{BOILERPLATE_TEXT}</title><style>p {{}}</style>
        <script>write("</p>{BOILERPLATE_TEXT}")</script></head><body><header>{BOILERPLATE_TEXT}</header><nav>{MENU}</nav>
        <!-- <p>{BOILERPLATE_TEXT} --><main><article>ARTICLE<aside>{BOILERPLATE_TEXT}</aside></article>
        <section id="comments"><article><p>{BOILERPLATE_TEXT}</p></article></section></main>
        <form><label>{BOILERPLATE_TEXT}</label></form><div>{BOILERPLATE_TEXT}</div><footer>{BOILERPLATE_TEXT}""",
    "named divisions": f"""<BODY class="has-sidebar"><DIV class='cookieNotice'>{BOILERPLATE_TEXT}</DIV>
        <div class="page with-sidebar"><div class="download">ARTICLE</div>
        <div id=sidebar><div><p>{BOILERPLATE_TEXT}</div>{BOILERPLATE_TEXT}</div></div><p hidden>{BOILERPLATE_TEXT}</p>
        <div style="display: none">{BOILERPLATE_TEXT}</div><div role="contentinfo">{BOILERPLATE_TEXT}</div>""",
    "unnamed divisions": f"""<div><div>Our site</div></div><div><div>{MENU}</div></div>
        <div><div>ARTICLE</div></div><div><div>Buy one now</div></div>
        <div><div>&copy; The owner</div></div>""",
    "close neighbours": "<div>ARTICLE</div><div>We use cookies</div><article>A teaser</article>",
    "inside a form": f"<form><nav>{MENU}<article>ARTICLE</article>{BOILERPLATE_TEXT}</form>",
    "bare": "ARTICLE",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("block", ["<p>{}</p>", "<p><b>{}<br>", "\n<div>\n{}\n</div>"])
def test_extracts_exact_article_text_from_each_layout(layout, block):
    html = LAYOUTS[layout].replace("ARTICLE", "".join(map(block.format, BLOCKS)))
    assert main_text(html) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a &amp;lt;\n b&nbsp;&#xe9;&#229; &lt;i&gt; ", "a &lt; b éå <i>"),
        (
            "<p>un<em>broken</em> 1 < 2<br>next<br> <br>apart",
            "unbroken 1 < 2 next\n\napart",
        ),
        (
            "<article><header><h1><a href=x>Title</a></h1></header><p>Of.",
            "Title\n\nOf.",
        ),
        (
            "<article><p>a</p><div><div class=ad>x</div></div><p><a href=x>b</a></p>",
            "a\n\nb",
        ),
        ("</div></p>stray<svg/> end<p", "stray end"),
        (f"<nav>{MENU}</nav><footer>{BOILERPLATE_TEXT}</footer>", ""),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
        ("<div><div>one</div></div><div><div>two</div></div>", "one\n\ntwo"),
        (
            f"<main><article><h1>Short</h1></article><div>{BOILERPLATE_TEXT}</div></main>",
            "Short",
        ),
        (
            f"<div><h1>Short</h1></div><div class=comments><h1>Talk</h1>{BOILERPLATE_TEXT}</div>",
            "Short",
        ),
    ],
    ids=range(10),
)
def test_handles_html_edge_cases(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<div>", "</b>", "<script>", "&"]
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = process_time()
    main_text("<i>" * 20_000 + piece * 100_000)
    assert process_time() - start_time < 10


def test_extracts_text_for_every_row_without_shuffle(spark):
    paragraphs = [generate_text(RNG, 30) for _ in range(5000)]
    pages = [
        (1, None),
        (2, ""),
        (None, "<p>\U0001f600"),
        (3, "é"),
        (3, "é"),
        (4, "<p>".join(paragraphs)),
    ]
    texts = ["", "", "\U0001f600", "é", "é", "\n\n".join(paragraphs)]
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, "id int, html string", pages))
    )
    assert_rows_equal(
        result_df.select("id", "text", "n_chars", "carried"),
        [
            (page[0], text, len(text), "mine")
            for page, text in zip(pages, texts, strict=True)
        ],
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert (
        extract_main_text(make_df(spark, "html string, text int", [])).collect() == []
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='page sidebar-left'><div id=header-fixed>{}</div>SIDEBAR</div>",
        "<article class='post comments-open'>{}</article>SIDEBAR",
        "<form id=page><div>{}</div>SIDEBAR</form>",
    ],
)
def test_wrapper_containing_title_and_most_text_is_not_boilerplate(layout):
    article = "<h1>Title</h1>" + "".join(map("<p>{}</p>".format, BLOCKS))
    page = layout.format(article).replace(
        "SIDEBAR", f"<div class=sidebar>{BOILERPLATE_TEXT}</div>"
    )
    html = f"<div class=header><h1>Our site</h1>{MENU}</div>{page}"
    assert main_text(html) == "\n\n".join(["Title", *BLOCKS])


@pytest.mark.parametrize(
    "heading, is_furniture",
    [("12 Comments", True), ("Kommentare (3):", True), ("Comments on the law", False)],
)
def test_section_without_id_or_class_is_classified_by_heading(heading, is_furniture):
    section = f"<section><h2>{heading}</h2><article><p>{BOILERPLATE_TEXT}</p></article></section>"
    expected_blocks = [
        BLOCKS[1],
        *([] if is_furniture else [heading, BOILERPLATE_TEXT]),
        "End",
    ]
    assert main_text(f"<article><p>{BLOCKS[1]}</p>{section}<p>End") == "\n\n".join(
        expected_blocks
    )
