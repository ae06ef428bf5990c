"""Synthetic HTML pages labeled with their main text, used to train the block classifier."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.html_blocks import extract_text_blocks
from holdfast.runtime import create_small_df

# Each page is one article template between randomly sampled header and footer templates.
# {main 3-9} expands to three to nine words of main text; {other 3-9} does the same for boilerplate.
HEADER_TEMPLATES = (
    """<header><a href="/">{other 1-3}</a><p>{other 3-9}</p></header>""",
    """<div class="cookie-notice"><p>{other 10-40} <a href="/">{other 1-2}</a></p></div>""",
    """<div class="ad">{other 2-30}</div>""",
    "<nav>LINKS</nav>",
    "<div>{other 2-25}</div>",
    "LINKS",
)
ARTICLE_TEMPLATES = (
    "<article><h1>{main 1-14}</h1>BODY</article>",
    "<article>BODY</article>",
    "<h1>{main 2-12}</h1>BODY",
    "LINKS<article><p>{main 12-160}</p></article>LINKS",
    """<div id="content"><h1>{main 2-12}</h1>BODY</div>""",
    """<main><article>BODY<div class="promo">{other 4-40}</div>BODY LINKS</article>
    <section><h2>{other 1-3}</h2><p>{other 4-70}</p></section></main>""",
    """<article><h1>{main 2-12}</h1><p>{main 8-40}</p><div>BODY</div>
    LINKS<div class="share">{other 1-9}</div>
    <div id="comments"><p>{other 3-60}</p></div></article>""",
    """<article><header><h1>{main 2-12}</h1></header><section>BODY</section>
    <aside>{other 2-30}</aside><div>{main 1-30}</div><section>BODY</section></article>""",
    """<table><tr><td class="nav">LINKS</td><td class="story">BODY</td></tr></table>""",
    "<div>LINKS<p>{other 1-6}</p>LINKS<h1>{main 2-12}</h1>BODY LINKS<p>{other 1-9}</p>LINKS</div>",
)
FOOTER_TEMPLATES = (
    "<aside><h3>{other 1-3}</h3><p>{other 5-40}</p>LINKS</aside>",
    """<div id="comments"><h2>{other 1-2}</h2><div><p>{other 3-60}</p></div>
    <div><p>{other 3-60}</p></div></div>""",
    "<form><p>{other 4-20}</p></form>",
    "<div><p>{other 10-90}</p></div>",
    "<footer>LINKS{other 3-30}</footer>",
)
PASSAGE_TEMPLATES = (
    "<p>{main 20-160}</p>",
    "<p>{main 5-40}</p>",
    "<p>{main 1-4}</p>",
    """<p>{main 3-40} <a href="/">{main 1-8}</a> {main 1-20}</p>""",
    """<p>{main 1-3} <a href="/">{main 1-4}</a></p>""",
    "<h2>{main 1-8}</h2><p>{main 15-90}</p>",
    "<ul><li>{main 1-12}</li><li>{main 1-12}</li></ul>",
    "<blockquote>{main 5-40}</blockquote>",
)
LINK_TEMPLATE = """<li><a href="/">{other 1-6}</a></li>"""
PAGES_PER_ARTICLE, BARE_SHARE = 30, 0.3

_PLACEHOLDER_PATTERN = re.compile(r"\{(main|other) (\d+)-(\d+)\}")
_SEMANTIC_TAG_PATTERN = re.compile(
    r"(?<=[</])(?:article|aside|footer|form|header|main|nav)(?=>)"
)
_CLASS_OR_ID_PATTERN = re.compile(r' (?:class|id)="[^"]*"')


def generate_example_pages(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate ``(html, main_text)`` training rows.

    Some pages are emitted a second time without semantic tags or class and id attributes.
    """
    rng, rows = random.Random(seed), []

    def generate_body(_: re.Match) -> str:
        passages = [
            PASSAGE_TEMPLATES[0],
            *rng.choices(PASSAGE_TEMPLATES, k=rng.randint(0, 7)),
        ]
        return "".join(rng.sample(passages, len(passages)))

    def expand_placeholder(match: re.Match) -> str:
        return " ".join([match[1]] * rng.randint(int(match[2]), int(match[3])))

    def sample_templates(templates: tuple[str, ...]) -> str:
        return "".join(rng.sample(templates, rng.randint(0, 3)))

    for article in ARTICLE_TEMPLATES * PAGES_PER_ARTICLE:
        layout = (
            sample_templates(HEADER_TEMPLATES)
            + article
            + sample_templates(FOOTER_TEMPLATES)
        )
        page = re.sub(
            "LINKS", lambda _: f"<ul>{LINK_TEMPLATE * rng.randint(1, 4)}</ul>", layout
        )
        page = _PLACEHOLDER_PATTERN.sub(
            expand_placeholder, re.sub("BODY", generate_body, page)
        )
        main_text = "\n\n".join(
            b.text for b in extract_text_blocks(page) if b.text.startswith("main")
        )
        rows.append((page, main_text))
        if rng.random() < BARE_SHARE:
            rows.append(
                (
                    _CLASS_OR_ID_PATTERN.sub(
                        "", _SEMANTIC_TAG_PATTERN.sub("div", page)
                    ),
                    main_text,
                )
            )
    return create_small_df(spark, rows, "html string, main_text string")
