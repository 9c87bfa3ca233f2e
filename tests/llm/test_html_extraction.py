"""Tests for wrapper inference and article extraction. All hosts and pages are synthetic."""

import random
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.articles import extract_article_blocks
from hirelake.llm.corpus import SCHEMAS
from hirelake.llm.html_extraction import describe_wrappers, extract_text, infer_wrappers
from hirelake.llm.html_tokens import parse
from hirelake.llm.wrappers import (
    align,
    dumps,
    format_wrapper,
    loads,
    build_page_wrapper,
    trim,
)
from hirelake.operators import skew
from tests.llm.support import (
    LONG_TEXT,
    to_row_counts,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, rows

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{title}
        <p>By {name}</p></header>{body}<footer>{name}</footer></article><section id=comments>
        {comments}</section></main><aside><p>{teaser}</p></aside><footer>{notice}</footer>""",
    "classes": """<div class="page has-sidebar"><div class=menu>{menu}</div><div class=cookie-bar>
        {notice}</div><div class="post post-{serial}">{title}<div class=entry>{body}
        <div class=ad>{teaser}</div></div></div><div class=comments>{comments}</div></div>""",
    "opaque": """<div class=k1>{menu}</div><div class=k2><p>{notice}</p></div><div class=k3>
        <div class=k4>{title}<div class=k7>{name}</div>{body}<p class=k8>{notice}</p></div>
        <div class=k5><h3>Also</h3><p>{teaser}</p></div>
        <div class=k6><h3>{count} replies</h3>{comments}</div></div>""",
    "bare": """<div>{menu}</div><div><div>{title}{body}</div><div><p>{teaser}</p></div></div>
        <div>{comments}</div><div>{notice}</div>""",
    "flat": "<div>{menu}</div>{title}{body}<div>{teaser}</div>{comments}<center>{notice}",
    "table": """<form><table><tr><td colspan=2>{menu}<tr><td>{title}{body}<td>{teaser}
        <tr><td>{notice}</table></form>""",
    "sections": """<div class=top><h1>Site</h1></div><main>{title}{sections}</main>
        <section><h2>Replies ({count})</h2>{comments}</section>""",
    "breaks": """<div class="row with-sidebar"><div class=t><h2>{headline}</h2></div>
        <div class=b>{broken}</div><div class=s>{teaser}</div></div>""",
    "nested": """<article>{title}<div class=q1>{body}</div><ul>{menu}</ul><div class=q2>
        <h2>Your views</h2>{comments}</div><form><p>{teaser}</p></form></article>""",
}


def generate_site_pages(layout, num_pages):
    """Yield (html, expected article text) pairs for the given layout."""
    rng = random.Random(layout)

    def generate_words(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    for _ in range(num_pages):
        title, paragraphs = generate_words(3, 8), [
            generate_words(2, 90) for _ in range(rng.randint(1, 7))
        ]
        replies = [generate_words(5, 50) for _ in range(rng.randrange(8))]
        num_links = rng.randint(3, 6)
        html = LAYOUTS[layout].format(
            menu="".join(
                f"<li><a href=/{n}>{generate_words(1, 2)}</a>" for n in range(num_links)
            ),
            title=f"<h1>{title}</h1>",
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            headline=title,
            sections="".join(
                f"<section><p>{paragraph}</section>" for paragraph in paragraphs
            ),
            broken="<br>\n<br/>".join(paragraphs),
            comments="".join(
                f"<div class=z><b>{generate_words(1, 1)}</b><p>{r}</p></div>"
                for r in replies
            ),
            teaser=generate_words(5, 25),
            name=generate_words(2, 2),
            notice=generate_text("notice", 60),
            count=len(replies),
            serial=rng.randrange(999),
        )
        yield html, "\n\n".join([title, *paragraphs])


def induce_wrapper(pages):
    return reduce(align, (build_page_wrapper(parse(html)) for html in pages))


def extract_article_text(html, wrapper=None):
    return "\n\n".join(extract_article_blocks(parse(html), wrapper))


def test_mismatches_generalize_to_slots_optionals_and_repetitions():
    pages = [
        "<h1>Books</h1><dl><dt>A<dd>one<dt>B<dd>two</dl>",
        "<h1>Books</h1><p>Sale</p><dl><dt>C<dd>three</dl>",
    ]
    assert format_wrapper(induce_wrapper(pages)) == (
        "<body><h1>#fixed</h1>(<p>#fixed</p>)?<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl></body>"
    )


HTML_FRAGMENTS = [
    *"<p> </p> <h2> <ul> <li> </ul> <div> </div> <pre> </pre> x y".split(),
    "<div class=a>",
]
TAG_SOUP = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=14).map("".join)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(TAG_SOUP, min_size=1, max_size=3),
    st.lists(TAG_SOUP, min_size=1, max_size=3),
)
def test_aligned_wrapper_matches_all_input_pages(left_pages, right_pages):
    def serialize(node):
        inner = "".join(map(serialize, node.children))
        return f"<{node.tag}>{inner}</{node.tag}>" if node.tag else "#"

    wrapper = align(
        induce_wrapper(left_pages), loads(dumps(induce_wrapper(right_pages)))
    )
    pattern = re.sub("#(slot|fixed)", "#", format_wrapper(wrapper))
    assert "|" not in pattern
    assert all(
        re.fullmatch(pattern, serialize(parse(html)))
        for html in left_pages + right_pages
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    pages = dict(generate_site_pages(layout, 40))
    wrapper = induce_wrapper(pages)
    assert [extract_article_text(html, wrapper) for html in pages] == list(
        pages.values()
    )


def test_strips_markup_and_decodes_entities_once():
    html = """<title>T</title><script>a= "</p><p>no"</script><article><h1 id=ads> A &amp;lt;\n B</h1>
        <!-- <p>no</p> --><p title="a>b"><b>Bo</b>ld&nbsp;and<br>1 < 2<p hidden>no<p>See
        <a href=/x>this</a> one&#33;<ul><li>One<li>Two</ul><table><tr><td>Cell</table></article>"""
    expected = ["A &lt; B", "Bold and 1 < 2", "See this one!", "One", "Two", "Cell"]
    assert extract_article_text(html).split("\n\n") == expected


def test_duplicate_pages_do_not_mark_article_as_boilerplate():
    ((html, text),) = generate_site_pages("semantic", 1)
    assert extract_article_text(html, induce_wrapper([html] * 50)) == text


def test_trimmed_wrapper_is_bounded_and_still_extracts_pruned_content():
    pages = [
        f"<div class=c{n}x><p>{generate_text(n, 9)}<p>{generate_text(-n, 9)}</div>"
        for n in range(1, 99)
    ]
    wrapper = trim(induce_wrapper(pages), max_terms=50)
    assert len(list(wrapper.walk())) <= 50
    assert (
        extract_article_text(pages[-1], wrapper)
        == f"{generate_text(98, 9)}\n\n{generate_text(-98, 9)}"
    )


@pytest.mark.parametrize(
    "usual",
    ["<p>{}</p>", "<div class=chapter><h2>{}</h2></div>"],
    ids=["box", "inside the box"],
)
def test_trimmed_wrapper_extracts_all_sections(usual):
    chapters = [
        (
            generate_text(f"h{n}", 3),
            generate_text(f"a{n}", 30),
            generate_text(f"b{n}", 40),
        )
        for n in range(3)
    ]
    chapters_html = "".join(
        "<div class=chapter><h2>{}</h2><p>{}<p>{}</div>".format(*c) for c in chapters
    )
    rare_page = f"<main><h1>Title</h1>{chapters_html}</main>"
    pages = [
        f"<main><h1>{generate_text(n, 4)}</h1>{usual.format(generate_text(-n, 4))}</main>"
        for n in range(40)
    ]
    num_common_terms = len(list(induce_wrapper(pages).walk()))
    pages += [
        rare_page,
        *(f"<div class=c{n}x><p>{generate_text(n, 9)}</div>" for n in range(20)),
    ]
    untrimmed = induce_wrapper(pages)
    trimmed = trim(induce_wrapper(pages), max_terms=2 * num_common_terms)
    assert len(list(trimmed.walk())) == num_common_terms
    article = "\n\n".join(
        ["Title", *(text for chapter in chapters for text in chapter)]
    )
    assert (
        extract_article_text(rare_page, trimmed)
        == extract_article_text(rare_page, untrimmed)
        == article
    )


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_extracts_text_for_every_crawled_page(cluster, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    crawl = [
        (n, f"https://{name}.Example.com:80/{n}", html, text)
        for name in LAYOUTS
        for n, (html, text) in enumerate(
            generate_site_pages(name, 90 if name == "opaque" else 30)
        )
    ]
    crawl += [
        crawl[0],
        (None, None, None, ""),
        (1, "no host", "", ""),
        (2, "//menu.example", "<nav>Only a menu</nav>", ""),
        (3, "//long.example", f"<p>{LONG_TEXT}", LONG_TEXT),
        (4, "//deep.example", "<div>" * 20_000 + "Deep down", "Deep down"),
        (5, "//broken.example", "Plain text" + "<a b='" * 20_000, "Plain text"),
    ]
    random.Random(5).shuffle(crawl)
    pages = with_clashing_columns(
        create_df(cluster, SCHEMAS["pages"], [row[:3] for row in crawl])
    )
    assert to_row_counts(extract_text(pages)) == Counter(
        (n, url, text) for n, url, _, text in crawl
    )
    counts = rows(describe_wrappers(infer_wrappers(pages)), "host", "n_pages")
    assert len(counts) == len(LAYOUTS) + 5 and dict(counts)["opaque.example.com"] == 90


def test_empty_input_returns_no_rows(spark):
    assert rows(extract_text(create_df(spark, SCHEMAS["pages"], []))) == []
