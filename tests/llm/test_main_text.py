import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.texts import table, with_conflicting_columns
from tourlake.llm.main_text import (
    Split,
    extract_main_text,
    fit_block_tree,
    labelled_pages,
    without_marks,
)
from tourlake.llm.text_blocks import extract_text_blocks

PAGES_SCHEMA = "page_id long, html string"
# These pages are synthetic, and none appears in the library's labelled training data.
FIRST_PARAGRAPH = "The old bridge was closed on Friday after inspectors found cracks in two of its five stone arches."
SECOND_PARAGRAPH = "Drivers face a detour of nine miles, and the council expects the repairs to last well into next summer."
MENU_HTML = "<a href='/'>Home</a> <a href='/a'>About</a> <a href='/c'>Contact</a>"
READER_COMMENT = "I have crossed that bridge every day for thirty years and never once felt unsafe on it, whatever they say."
HTML_FRAGMENTS = "<|>|</|<!|<![|]]>|<!--|-->|<?|&|&#|&#x|;|=|'|\"|p|a|br|script|main|9|\x00|\n| ".split(
    "|"
)
ARTICLE_HTML = f"<h1>Bridge shut</h1><p>{FIRST_PARAGRAPH}</p><p>Nobody was hurt.</p><p>{SECOND_PARAGRAPH}</p>"


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(labelled_pages(spark))


def texts(spark, tree, pages: list[str | None]) -> list[str]:
    extracted_df = extract_main_text(
        table(spark, list(enumerate(pages)), PAGES_SCHEMA), tree
    )
    return [
        row.text for row in extracted_df.orderBy("page_id").select("text").collect()
    ]


def test_extracts_article_from_unseen_layouts(spark, tree):
    layouts = [
        f"<header>Town Crier</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{READER_COMMENT}</aside><footer>©",
        f"<main>{ARTICLE_HTML}<section id='comments'><article><p>{READER_COMMENT}</article></section></main><div>{READER_COMMENT}</div>",
        f"<div class='cookie-banner'>{READER_COMMENT}</div><div class='layout with-sidebar'><div class='post-body'>{ARTICLE_HTML}"
        f"<div class='ad-slot'>{READER_COMMENT}</div><p>{MENU_HTML}</div><div class='sidebar'><p>{READER_COMMENT}</div></div>",
        f"<form><div>{MENU_HTML}</div><div role='main'>{ARTICLE_HTML}<p hidden>{READER_COMMENT}</p></div><label>Search</label></form>",
        f"<div>{MENU_HTML}</div><div>Sign in</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>© Town Crier</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td><a href='/1'>{READER_COMMENT}</a></table>",
        f"<nav>{MENU_HTML}</nav><article class='post comments-open'>{ARTICLE_HTML}</article>",
        f"<nav>{MENU_HTML}</nav><div class='widget Blog'><article>{ARTICLE_HTML}</article></div>",
        f"<nav>{MENU_HTML}</nav><div class='widget Blog'>{ARTICLE_HTML}</div>",
        f"<div class='page share-enabled'><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article></div>",
        f"<article><h1>Bridge shut</h1><p>{FIRST_PARAGRAPH}<section id='related-work'><h2>Nobody was hurt.</h2><p>{SECOND_PARAGRAPH}",
        f"<article><header><h1>Bridge shut</h1></header><p>{FIRST_PARAGRAPH}<p>Nobody was hurt.<p>{SECOND_PARAGRAPH}</article>",
        f"<article>{ARTICLE_HTML}</article><div id='comments'>{f'<p>{READER_COMMENT}' * 30}</div>",
    ]
    assert texts(spark, tree, layouts) == [
        f"Bridge shut\n\n{FIRST_PARAGRAPH}\n\nNobody was hurt.\n\n{SECOND_PARAGRAPH}"
    ] * len(layouts)


def test_extraction_matches_brute_force_and_tolerates_missing_semantic_markup(
    spark, tree, data_root
):
    original_pages = pq.read_table(data_root / "sf0.01" / "pages.parquet")[
        "html"
    ].to_pylist()
    pages = [*original_pages, *map(without_marks, original_pages)]
    actual = texts(spark, tree, pages)
    assert actual == [
        brute_force.extract_kept_text(extract_text_blocks(page), tree) for page in pages
    ]
    assert not any(
        markup in page
        for page in pages[len(original_pages) :]
        for markup in ("<article", "<nav", "class=")
    )
    assert sum(
        stripped == original
        for original, stripped in zip(actual, actual[len(original_pages) :])
    ) >= 0.95 * len(original_pages)


def test_strips_markup_and_preserves_text(spark, tree):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        "<article><p> a &amp;lt;\n b&nbsp;&#233;&#x1F600; <b>c</b>d<br>e<br> <br>f": "a &lt; b é😀 cd e\n\nf",
        "<article>a<script>t='</p>'</script><!-- <p>no --><style>p{}</style> b <![if x]>1 < 2</i></div>": "a b 1 < 2",
        "<ARTICLE><P title='a>b'><B>open<P>next</ARTICLE><FOOTER>end": "open\n\nnext",
        "<article>" + "<div>again" * 20_000: "\n\n".join(["again"] * 20_000),
    }
    assert texts(spark, tree, list(cases)) == list(cases.values())


def test_preserves_rows_and_columns_without_shuffle(spark, tree):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(None, "<main>a")] * 2, PAGES_SCHEMA),
        "Text",
        "blocks",
        "b",
        "given",
    )
    extracted_df = extract_main_text(pages_df, tree)
    assert extracted_df.columns == [*pages_df.drop("text").columns, "text"]
    assert [(row.text, row.blocks) for row in extracted_df.collect()] == [
        ("a", "theirs")
    ] * 2
    assert extracted_df.rdd.toDebugString().count(b"Shuffled") == 0
    assert texts(spark, tree, []) == []


def test_decision_tree_fits_training_labels(spark):
    # The content block follows a link, so only the previous block's link density can identify it.
    page = "<p>a b<p>c d<p><a href='/'>e f</a><p>g h<p>i j<p>k l"
    tree = fit_block_tree(
        table(spark, [(page, "g h")] * 2 + [(None, None)], "html string, text string")
    )
    assert tree == Split("previous_link_density", 0.5, False, True)
    assert fit_block_tree(table(spark, [], "html string, text string")) is True


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    for block in extract_text_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split()) != ""
            and 0 <= block.link_density <= 1
        )
