"""Tests for main text extraction, using synthetic pages with layouts unseen during training."""

import html
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import generate_text, read_sample_rows
from tests.support import collect_sorted, get_executed_plan, collect_tuples
from tillhouse.llm.html_blocks import extract_text_blocks
from tillhouse.llm.labelled_pages import generate_labelled_pages
from tillhouse.llm.main_text import extract_main_text, train_tree
from tillhouse.operators.frames import create_small_dataframe

TITLE = generate_text(0, 6)
FIRST = generate_text(1, 70)
SHORT = generate_text(2, 3)
LAST = generate_text(3, 45)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
MENU_HTML = "<ul>" + "<li><a href=/>Some page</a>" * 6 + "</ul>"
BOILERPLATE_TEXT = generate_text("chatter", 35)

LAYOUTS = {
    "html5": f"""<header><h1><a href=/>Site</a></h1><p>{BOILERPLATE_TEXT}</header><nav>{MENU_HTML}</nav><main>
        <article>{ARTICLE_HTML}<footer>Filed under things</footer></article><section id=comments>
        <article><p>{BOILERPLATE_TEXT * 9}</article></section></main><aside><p>{BOILERPLATE_TEXT}</aside>""",
    "class names": f"""<div class=cookie-bar>{BOILERPLATE_TEXT}</div><div id=topNav>{MENU_HTML}</div>
        <div class="content-sidebar-wrap"><div class="entry-content">{ARTICLE_HTML}
        <div class=ad-slot><p>{BOILERPLATE_TEXT}</div></div><div class=sidebar><p>{BOILERPLATE_TEXT}</div></div>""",
    "bare divs": f"""<div>{MENU_HTML}</div><div>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div><div><h3>Replies</h3>
        <div><a href=/u>ann</a><p>{BOILERPLATE_TEXT}</p></div><div><a href=/u>bo</a><p>{BOILERPLATE_TEXT}</p></div>
        </div><div>&copy; Site, all rights reserved</div>""",
    "table": f"""<table><tr><td colspan=2>Site name<tr><td>{MENU_HTML}<td>{ARTICLE_HTML}
        <tr><td colspan=2>&copy; Site, all rights reserved</table>""",
    "page in a form": f"""<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>
        <form><p>{BOILERPLATE_TEXT}<input><button>Send</button></form>""",
    "titled by a header": f"""<body class=has-sidebar><nav>{MENU_HTML}</nav><article><header>
        <h1>{TITLE}</h1></header><p>{FIRST}<aside><p>{BOILERPLATE_TEXT}</aside><p>{SHORT}<p>{LAST}
        </article>""",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(generate_labelled_pages(spark))


def create_pages_df(spark, rows):
    df = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    return df.withColumns({"text": lit("extra"), "blocks": lit("extra")})


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a <b>b</b>c\n\t&amp; &eacute;&#33;&nbsp;d<br>e", ["a bc & é! d", "e"]),
        ('<script>x = "</p>"</script><style>p{}</style><!-- <p>no --><p>a', ["a"]),
        (
            "<title>t</title><p hidden>a<p>b<span style='display: none'>c</span>d",
            ["bd"],
        ),
        (
            "<p>a<svg><title>b</title><g><text>c</text></g></svg> d</p></div></b>e",
            ["a d", "e"],
        ),
        ("<a title='1 > 0'>a</a> < b &#" + "9" * 5_000 + ";", ["a < b �"]),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
    ],
    ids=["inline", "code", "hidden", "stray_tags", "odd_characters", "deep"],
)
def test_blocks_contain_only_visible_text(markup, texts):
    assert [block[0] for block in extract_text_blocks(markup)] == texts


def test_extracts_full_article_without_boilerplate_in_each_layout(spark, tree):
    extracted_df = extract_main_text(
        create_pages_df(spark, [(0, *layout) for layout in LAYOUTS.items()]), tree
    )
    article = "\n".join([TITLE, FIRST, SHORT, LAST])
    assert dict(collect_tuples(extracted_df["url", "text"])) == dict.fromkeys(
        LAYOUTS, article
    )
    assert "Exchange" not in get_executed_plan(extracted_df)


def test_returns_one_row_per_edge_case_page(spark, tree):
    long_page = f"<article>{f'<p>{FIRST}' * 8_000}</article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "u", MENU_HTML),
        (3, "u", long_page),
    ]
    expected = [(*row[:2], "") for row in rows[:4]] + [
        (3, "u", "\n".join([FIRST] * 8_000))
    ]
    assert collect_sorted(
        extract_main_text(create_pages_df(spark, rows), tree).drop("n_blocks")
    ) == collect_sorted(expected)


def test_word_precision_and_recall_on_held_out_pages(spark, tree):
    held_out_df = generate_labelled_pages(spark, seed=1).selectExpr(
        "0 AS page_id", "main_text AS url", "html"
    )
    expected, actual = map(
        " ".join,
        zip(*collect_tuples(extract_main_text(held_out_df, tree)["url", "text"])),
    )
    assert actual.count("story") > 0.98 * expected.count("story")
    assert actual.count("other") < 0.02 * actual.count("story")


def test_extracts_exact_article_text_from_sample_pages(spark, tree, sample_dir):
    def extract_expected_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    extracted_df = extract_main_text(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), tree
    )
    expected = [
        (row["page_id"], extract_expected_text(row["html"]))
        for row in read_sample_rows(sample_dir, "pages")
    ]
    assert collect_sorted(extracted_df["page_id", "text"]) == collect_sorted(expected)
