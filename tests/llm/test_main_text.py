"""Tests for main text extraction on synthetic pages with layouts the decision tree was not trained on."""

import time
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm.html_blocks import extract_text_blocks
from holdfast.llm.html_examples import generate_example_pages
from holdfast.llm.main_text import FEATURES, extract_main_text, fit_block_tree
from holdfast.runtime import create_small_df
from tests.llm.corpus import generate_text
from tests.support.compare import collect_rows

A = generate_text(1, 70)
B = "Yes."
C = generate_text(3, 45)
NOISE = generate_text(4, 30)
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
LINKS = "<ul><li><a href='/a'>Home</a><li><a href='/b'>All the news</a></ul>"
HTML_LAYOUTS = [
    f"""<html><head><title>{NOISE}</title><style>p{{}}</style><script>s="</p><p>{NOISE}"</script>
    </head><body class="has-sidebar"><nav>{LINKS}</nav><!-- <p>{NOISE}</p> --><article>{BODY}
    <form><label>{NOISE}</label><button>Send</button></form></article><footer>{NOISE}""",
    f"""<div class="siteHeader">{NOISE}</div><div class="layout with-sidebar"><main><p><b>{A}<br>
    <p>{B}<div class="ad-slot">{NOISE}</div><p>{C}</main><div role="complementary">{NOISE}</div>
    </div><section id="comments"><article><p>{NOISE * 9}</p></article></section>""",
    f"""<div>{LINKS}</div><div><div>{A}</div><div>{B}</div><div>{C}</div></div><div>{LINKS}</div>
    <div>{NOISE}</div>""",
    f"<TABLE><TR><TD>{LINKS}<TD>{A}<BR><BR>{B}<BR>\n<BR>{C}<TR><TD>&copy; someone</TABLE>",
    f"""<article><div><p>{A}</p></div><p hidden>{NOISE}</p><div><p>{B}</p></div><svg><text>x</text>
    </svg><div><p title="a>b">{C}</p></div>{LINKS}</article>""",
    BODY,
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_example_pages(spark))


def extract(spark, tree, pages):
    pages_df = create_small_df(spark, [(page,) for page in pages], "html string")
    pages_df = pages_df.withColumns({"text": F.lit(1), "blocks": F.lit(1)})
    return [row["text"] for row in collect_rows(extract_main_text(pages_df, tree))]


def test_extracts_only_article_text_from_unseen_layouts(spark, tree):
    assert extract(spark, tree, HTML_LAYOUTS) == [f"{A}\n\n{B}\n\n{C}"] * len(
        HTML_LAYOUTS
    )


def test_high_recall_and_precision_on_held_out_pages(spark, tree):
    rows = collect_rows(extract_main_text(generate_example_pages(spark, seed=1), tree))
    main_count, boilerplate_count = (
        sum(row["text"].count(word) for row in rows) for word in ("main", "other")
    )
    assert main_count > 0.85 * sum(row["main_text"].count("main") for row in rows)
    assert boilerplate_count < 0.05 * main_count


def test_handles_edge_case_pages(spark, tree):
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "<article>a&nbsp;&amp;\n b<i>c</i> &lt;p&gt; &#x1F642; 1 < 2<br>x": "a & bc <p> 🙂 1 < 2 x",
        f"<article>{f'<p>{A}' * 5_000}": "\n\n".join([A] * 5_000),
    }
    assert extract(spark, tree, [*cases] * 2) == [*cases.values()] * 2
    assert extract(spark, tree, []) == []
    assert fit_block_tree(generate_example_pages(spark).limit(0)) is True


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"&#; a", "<p>", "</p>", "<h1>", "<!--", "<li", "<main>"]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    for block in extract_text_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split()) != ""
            and 0 <= block.link_density <= 1
        )


@pytest.mark.parametrize(
    "piece", ["<div>x", "</b>", "<b>", '<a b="', "<!--", "<", "&#9", "9"]
)
def test_parses_adversarial_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_text_blocks("&#" + piece * 50_000)
    assert time.process_time() - start_time < 10


def test_neighbour_features_do_not_override_explicit_markup(tree):
    sizes, densities = (0, 1, 5, 30, 300), (0, 0.5, 1)
    feature_grid = product(
        sizes[1:], (0, 0.5), sizes, densities, sizes, densities, (0, 1), (-1, 1), (0, 1)
    )
    for features in feature_grid:
        node = tree
        while not isinstance(node, bool):
            node = node.at_most if features[node.feature] <= node.cut else node.above
        assert node == (features[FEATURES.index((0, "placement"))] == 1), features
