"""Test wrapper induction and text extraction on synthetic sites with known article text."""

from __future__ import annotations

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from procurelens.llm import queries
from procurelens.llm.html_extraction import extract_page_text
from procurelens.llm.markup import TEXT, Block, parse_page
from procurelens.llm.wrappers import (
    MAX_TERMS,
    Term,
    dump_wrapper,
    generalise,
    load_wrapper,
    build_page_expression,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import random_words, read_sample_rows

# Layouts that mark their sections with semantic tags, with class names, or not at all.
LAYOUTS = {
    "tags": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>{body}<aside>{blurb}</aside>"
    "<form><label>Mail</label></form></article><section id=comments>{comments}</section></main>"
    "<footer>{blurb}</footer>",
    "classes": "<form><div class='page has-sidebar'><div class=topMenu>{menu}</div><div class=post><h1>{title}</h1>"
    "<div class=text>{body}<div class=ad-slot>{blurb}</div></div></div><div class=comment-list>{comments}</div>",
    "soup": "<div>{menu}</div><div class=a1><p>{terms}</div><div class=b><h1>{title}</h1>{body}"
    "<div>Tell a friend!</div><ul><li>{menu}</ul></div><div class=c>{comments}</div><div>{blurb}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{blurb}<tr><td>{terms}</table>",
}
TAGS = st.sampled_from(
    [
        "<p>",
        "</p>",
        "<h2>",
        "</h2>",
        "<ul>",
        "<li>",
        "</ul>",
        "<div>",
        "</div>",
        "text",
        "text",
    ]
)


def induce_wrapper(*sources: str) -> Term:
    return reduce(
        generalise,
        (build_page_expression(parse_page(source)) for source in sources),
        None,
    )


def tokens(block: Block) -> str:
    return (
        TEXT
        if block.tag == TEXT
        else f"<{block.label}>{''.join(map(tokens, block.children))}</{block.tag}>"
    )


def make_page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""

    def random_text(min_words: int, max_words: int) -> str:
        return " ".join(random_words(rng, rng.randint(min_words, max_words)))

    title = random_text(2, 6)
    paragraphs = [random_text(5, 90) for _ in range(rng.randint(1, 6))]
    page = layout.format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu=" ".join(f"<a href=/>{random_text(1, 3)}</a>" for _ in range(8)),
        blurb=random_text(5, 20),
        terms="The same long terms of use on every page. " * 60,
        comments="".join(
            f"<div><h4>{random_text(1, 1)}</h4><p>{random_text(5, 120)}</div>"
            for _ in range(rng.randrange(5))
        ),
    )
    return page, " ".join([title, *paragraphs])


def test_mismatches_become_slots_optionals_and_repeats():
    wrapper = induce_wrapper(
        "<h2>Books</h2><ul><li>one</ul><dl><dt>a<dd>b</dl>",
        "<h2>Books</h2><p>sold out</p><ul><li>second<li>third</ul><dl><dt>c<dd>d<dt>e<dd>f</dl>",
        "<h2>Books</h2><ul><li>the fourth</ul><dl><dt>g<dd>h</dl>",
    )
    assert load_wrapper(dump_wrapper(wrapper)).expression() == (
        "<body><h2>#fixed</h2>(<p>#text</p>)?<ul>(<li>#text</li>)+</ul>"
        "<dl>((<dt>#text</dt>)?(<dd>#text</dd>)?)+</dl></body>"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(TAGS, max_size=25).map("".join), min_size=2, max_size=5))
def test_merged_wrappers_match_all_training_pages(sources):
    wrapper = generalise(induce_wrapper(*sources[0::2]), induce_wrapper(*sources[1::2]))
    pattern = re.compile(wrapper.expression().replace("#fixed", TEXT))
    assert all(pattern.fullmatch(tokens(parse_page(source))) for source in sources)


def test_wrapper_size_is_bounded_for_host_without_template():
    rng = random.Random(14)
    class_names = ["".join(rng.choices("bcdfgh", k=9)) for _ in range(3000)]
    sources = [
        "".join(f"<div class={name}>text {name}</div>" for name in class_names[n::30])
        for n in range(30)
    ]
    wrapper = induce_wrapper(*sources)
    assert len(wrapper.walk()) <= MAX_TERMS
    assert (
        extract_page_text("<nav>menu</nav><article><p>unseen layout</article>", wrapper)
        == "unseen layout"
    )


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>un<b>bro</b>ken &amp;amp; &#233;&eacute;\n\t &lt;p&gt;<br>a<p>b",
            "unbroken &amp; éé <p> a b",
        ),
        (
            "<title>t</title><script>a = '</p>'</script><STYLE>p {}</style ><!-- <p>x --><p title='>'>kept",
            "kept",
        ),
        (
            "<p>1 < 2, <a href='/'>a link</a><span hidden>not shown</span>",
            "1 < 2, a link",
        ),
        (
            "<nav>menu</nav><div class=ad>buy</div><article></article><footer>end</footer>",
            "",
        ),
        (
            "<pre>x = 1 <span class=comment># highlighted</span></pre>",
            "x = 1 # highlighted",
        ),
        (
            "<article><header><h1>Title</h1><p>by someone</header>lead<p>body</article>",
            "Title lead body",
        ),
        (
            "<h1>Title</h1><div><p>first part</div><aside>x</aside><div><p>second</div>",
            "Title first part second",
        ),
        (
            "<div class='post ad-free'><p>text<table><tr><td>1<td>2</table><ul><li>3</ul></div>",
            "text 1 2 3",
        ),
        ("no markup at all", "no markup at all"),
        ("<p>cut off <a href='", "cut off"),
        ("<div>" * 5000 + "deep" + "</p>" * 5000, "deep"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(12),
)
def test_parses_html_like_a_browser(source, text):
    assert extract_page_text(source, None) == text


@pytest.mark.parametrize(
    "layout, article",
    [
        (
            "<div class=x><h1>{title}</h1><div class=lead><p>{short}</div><div class=one><p>{long}</div>"
            "<div class=ad>{other}</div><div class=two><h2>More</h2><p>{rest}</div>{remarks}</div>",
            "{title} {short} {long} More {rest}",
        ),
        (
            "<header><h1>Site</h1></header><div class=x><div class=post-header><h1>{title}</h1><p>{other}</div>"
            "<div class=y><p>{long}</div><div class=z><h3>About</h3><p>{short}</div></div>",
            "{title} {long}",
        ),
        (
            "<div id=page><header><h1>Site</h1></header><div class=y><p>{long}</div><div><p>{short}</div>",
            "{long}",
        ),
        (
            "<article><h1>{title}</h1><h2>Method</h2><p>{long}<table><tr><th>Part<th>Use<tr><td>{short}<td>{rest}"
            "</table><h2>Your views</h2><section><article><p>{other}</article></section></article>",
            "{title} Method {long} Part Use {short} {rest}",
        ),
        (
            "<article><div class=entry-header><div><h1>Diary</h1></div>{other}</div><p>{long}</article>",
            "Diary {long}",
        ),
    ],
    ids=["named parts", "own header", "site header", "fixed captions", "fixed title"],
)
def test_wrapper_separates_article_from_adjacent_boilerplate(layout, article):
    rng = random.Random(18)
    word_counts = {"title": 4, "short": 12, "long": 150, "rest": 30, "other": 20}
    page_fields = [
        {
            name: " ".join(random_words(rng, count))
            for name, count in word_counts.items()
        }
        for _ in range(6)
    ]
    comments = [
        f"<div class=r><p>{fields['other']}</div>" * (i % 2)
        for i, fields in enumerate(page_fields)
    ]
    pages = [
        layout.format(**fields, remarks=comment)
        for fields, comment in zip(page_fields, comments)
    ]
    wrapper = induce_wrapper(*pages)
    assert [extract_page_text(page, wrapper) for page in pages] == [
        article.format(**fields) for fields in page_fields
    ]


def test_extracts_articles_with_multiple_layouts_and_host_skew(
    spark, corpus, as_on_a_cluster
):
    rng = random.Random(15)
    hosts = [*LAYOUTS, "mixed", "mixed"] * 30
    generated = [
        make_page(rng, LAYOUTS.get(host) or rng.choice([*LAYOUTS.values()]))
        for host in hosts
    ]
    pages = [
        (n, f"https://{host}.example.com/{n}", page)
        for n, (host, (page, _)) in enumerate(zip(hosts, generated))
    ]
    expected = [
        (n, url, text, len(text)) for (n, url, _), (_, text) in zip(pages, generated)
    ]
    assert (
        sorted(queries.html_extraction(spark, corpus(pages=pages)).collect())
        == expected
    )


@pytest.mark.parametrize("files", [1, 5])
def test_keeps_all_templates_when_host_exceeds_wrapper_capacity(spark, corpus, files):
    rng, generated = random.Random(19), []
    for _ in range(60):
        outer_class, *class_names = (
            "".join(rng.choices("bcdfgh", k=9)) for _ in range(21)
        )
        template = "".join(
            f"<p class={name}>Fixed words of {name}</p>" for name in class_names
        )
        generated += [
            make_page(
                rng,
                f"<div class={outer_class}><h1>{{title}}</h1>{{body}}{template}</div>",
            )
            for _ in range(3)
        ]
    generated += [make_page(rng, layout) for layout in [*LAYOUTS.values()] * 30]
    rng.shuffle(generated)
    cases = [("large", *case) for case in [*generated, generated[0], (None, "")]]
    cases += [("small", *make_page(rng, LAYOUTS["soup"])) for _ in range(30)]
    pages = [
        (n, f"https://{host}.example.com/{n}", page)
        for n, (host, page, _) in enumerate(cases)
    ]
    result_df = queries.html_extraction(spark, corpus(pages=pages, files=files))
    assert_same_rows(
        result_df.select("page_id", "text"),
        [(n, text) for n, (_, _, text) in enumerate(cases)],
    )


def test_distinguishes_constants_from_slots_across_many_siblings():
    def build_page(page_id: int) -> str:
        texts = (f"fixed {n}" if n % 2 else f"own {page_id} {n}" for n in range(150))
        return "".join(
            f"<p class={'bcdfg'[n % 5]}>{text}</p>" for n, text in enumerate(texts)
        )

    assert extract_page_text(
        build_page(0), induce_wrapper(*map(build_page, range(4)))
    ) == " ".join(f"own 0 {n}" for n in range(0, 150, 2))


@pytest.mark.parametrize("depth", [150, 5000])
def test_removes_boilerplate_at_any_depth(depth):
    inner_html = (
        "<nav>menu</nav><p>the article</p><div class=ad>buy</div><footer>end</footer>"
    )
    assert extract_page_text("<div>" * depth + inner_html, None) == "the article"
    outer_html = f"<div class=content-sidebar><article><header><h1>Title</h1>by someone</header>{inner_html}</article></div>"
    assert extract_page_text("<div>" * depth + outer_html, None) == "Title the article"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_templates_are_learned_at_any_depth(layout):
    rng = random.Random(20)
    pages, articles = zip(
        *(make_page(rng, "<div>" * 1200 + LAYOUTS[layout]) for _ in range(10))
    )
    wrapper = load_wrapper(dump_wrapper(induce_wrapper(*pages)))
    assert wrapper.expression().count("<div") >= 1200
    assert tuple(extract_page_text(page, wrapper) for page in pages) == articles


@pytest.mark.parametrize("before, between", [(9, 0), (0, 9), (300, 300)])
def test_locates_body_from_title_regardless_of_sibling_count(before, between):
    notice = "<div class=notice>note</div>"
    body = "the article itself"
    adjacent_text = "a longer text that stands beside it"
    page = f"{notice * before}<h1>Title</h1>{notice * between}<div class=x><p>{body}</div><div><p>{adjacent_text}</div>"
    assert extract_page_text(page, None) == f"Title {body}"


def test_handles_edge_cases_and_empty_input(spark, corpus):
    paragraphs = [f"paragraph {n} 😀" for n in range(30_000)]
    cases = [
        (1, None, None, ""),
        (None, "not a url", "", ""),
        (
            2,
            "http://long.example.com",
            "<p>".join(["", *paragraphs]),
            " ".join(paragraphs),
        ),
        *[
            (
                3,
                "http://copies.example.com",
                f"<div class=ad>{n // 2}</div><p>copied",
                "copied",
            )
            for n in range(8)
        ],
    ]
    result_df = queries.html_extraction(
        spark, corpus(pages=[case[:3] for case in cases])
    )
    assert_same_rows(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert queries.html_extraction(spark, corpus()).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sample_page_text_matches_article_element(spark, sample_folder, scale):
    def extract_article(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("<article>.*</article>", page, re.S)[0])
            ).split()
        )

    folder = sample_folder(scale)
    expected = [
        (page_id, extract_article(page))
        for page_id, page in read_sample_rows(folder, "pages", "page_id", "html")
    ]
    assert_same_rows(
        queries.html_extraction(spark, folder).select("page_id", "text"), expected
    )
