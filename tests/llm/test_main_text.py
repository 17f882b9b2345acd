"""Tests for main text extraction. All sites, articles and reader comments are synthetic."""

from functools import reduce

import pytest

from tests.llm.corpus import (
    extra_columns_preserved,
    make_df,
    generate_text,
    write_tables,
)
from tests.support import collect_sorted_rows, sort_rows
from tillhouse.llm import queries
from tillhouse.llm.article_slots import article_slots
from tillhouse.llm.html_blocks import parse
from tillhouse.llm.main_text import extract_main_text, infer_wrappers
from tillhouse.llm.wrappers import decode, encode, generalise, match, wrapper_of

TEMPLATES = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>x="</p>"</script></head>
        <body><header><h1>The Site</h1><nav>{menu}</nav></header><!-- {advert} --><div class="ad">{advert}</div>
        <main><article><header><h1>{title}</h1><p>By {name}</p></header>{body}<div class="share-box">{advert}</div>
        <section id="comments">{comments}</section></article><aside>{advert}</aside></main>
        <form><label>Mail</label><input></form><footer>{advert}</footer></body></html>""",
    "classes": """<body class="has-sidebar"><form><div id="topMenu">{menu}</div>
        <div class="cookie-bar">We use cookies</div>
        <div class="wrap"><div class="post"><h1>{title}</h1><div class="entry">{body}</div></div>
        <div class="sidebar"><p>{advert}</p></div></div><div class="comments">{comments}</div></form>""",
    "meaningless": """<div class="q">{menu}</div><div class="w">{advert}</div><div class="e"><h1>{title}</h1>{body}
        <div class="r">Sign up for our weekly letter and never miss a story again.</div></div>
        <div class="t">{comments}</div><div class="y">All rights reserved by the owners of this site.</div>""",
    "nested": """<div class="page sidebar-left"><div class="sidebar">{menu}</div><div class="a">
        <div class="entry-header"><h1>{title}</h1>{name}</div>{body}<div class="b">{comments}</div></div></div>""",
    "bare": "<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{body}</div><div>Imprint and address</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>Imprint and address</table>",
}


def generate_page_and_article(rng, template):
    title = generate_text(rng, 5)
    paragraphs = [
        generate_text(rng, rng.randint(15, 60)) for _ in range(rng.randint(1, 6))
    ]
    comments = (
        f"<div class=k><div class=u>{generate_text(rng, 1)}</div><p>{generate_text(rng, 70)}</p></div>"
        for _ in range(rng.randint(0, 7))
    )
    page = template.format(
        title=title,
        body="".join(
            rng.choice(["<p>{}</p>", "<p><b>{}<br>", "\n<P>\n{} </P>"]).format(text)
            for text in paragraphs
        ),
        menu="<ul>"
        + "".join(
            f"<li><a href=/x>{generate_text(rng, 1)}</a>"
            for _ in range(rng.randint(1, 6))
        )
        + "</ul>",
        advert=generate_text(rng, 10),
        name=generate_text(rng, 2),
        comments="".join(comments),
    )
    return page, "\n\n".join([title, *paragraphs])


def build_merged_wrapper(*pages):
    return reduce(generalise, (wrapper_of(parse(page)) for page in pages))


def extract_text(page):
    wrapper = build_merged_wrapper(page)
    blocks = match(wrapper, parse(page))
    content_slots = article_slots(wrapper, {slot for slot, _ in blocks})
    return "\n\n".join(block.text for slot, block in blocks if slot in content_slots)


def test_extracts_articles_from_all_templates(spark, tmp_path, small_pieces, rng):
    sites = [name for name in TEMPLATES for _ in range(25)]
    cases = [
        (
            f"https://{site}.example/{index}",
            *generate_page_and_article(rng, TEMPLATES[site]),
        )
        for index, site in enumerate(sites)
    ]
    cases += [
        ("http://mixed.example/", *generate_page_and_article(rng, TEMPLATES[site]))
        for site in sites[::3]
    ]
    pages = [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)]

    result = queries.main_texts(spark, write_tables(tmp_path, pages=pages))

    assert collect_sorted_rows(result) == [
        (page_id, url, text, len(text)) for page_id, (url, _, text) in enumerate(cases)
    ]


def test_generalises_mismatches_to_slots_optionals_and_repeats():
    wrapper = build_merged_wrapper(
        "<h1>a</h1><div class=x>b</div><p>same</p>",
        "<h1>c</h1><h2>d</h2>" + "<div class=x>e</div>" * 2 + "<p>same",
    )
    assert str(wrapper) == "<><h1>#text</><h2>#text</>?(<div x>#text</>)+<p>#text</></>"
    assert [
        node.constant is not None for node in wrapper.walk() if node.label == "#text"
    ] == [False, True, False, True]
    assert match(wrapper, parse("<h1>f</h1>" + "<div class=x>g</div>" * 9 + "<p>h</p>"))
    assert match(wrapper, parse("<h1>f</h1><p>h</p>")) is None


def test_wrapper_matches_all_training_pages(rng):
    tags = [
        "<div>",
        "<div class=a>",
        "</div>",
        "</div>",
        "<p>",
        "<h2>",
        "</h2>",
        "<ul>",
        "<li>",
        "</ul>",
        "<hr>",
    ]
    for _ in range(150):
        pages = [
            "".join(
                rng.choice(tags) + rng.choice(["", f" w{n} "])
                for n in range(rng.randint(0, 30))
            )
            for _ in range(6)
        ]
        wrapper = decode(
            encode(
                generalise(
                    build_merged_wrapper(*pages[:3]), build_merged_wrapper(*pages[3:])
                )
            )
        )
        for page in pages:
            words = " ".join(
                block.text for _, block in match(wrapper, parse(page))
            ).split()
            assert words == [word for word in page.split() if word.startswith("w")]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b&#33;&nbsp;&eacute;\n\t c<b>d</b>e<br>f</p>",
            "a &lt; b! é cde f",
        ),
        (
            '<p title="a > b">1 < 2</p><p hidden>no</p><p>x<span style="display: none">no</span>y',
            "1 < 2\n\nxy",
        ),
        (
            "<article><p>one<button>Like</button></p><ul><li>two<li>three</ul>four</article>",
            "one\n\ntwo\n\nthree\n\nfour",
        ),
        (
            "<nav>unclosed<article><h1>Title</h1><p>Some longer body text.</article>",
            "Title\n\nSome longer body text.",
        ),
        ("<p>before<script>never closed <p>x", "before"),
        ("<div>" * 5000 + "deep<nav>menu</nav>", "deep"),
        ("just text", "just text"),
        ("<article><p>a<ul>" + "<li>b<ul><li>c</ul>" * 2, "a" + "\n\nb\n\nc" * 2),
        (
            '<i class="icon-menu"/><div>one<br>line<br> <br/>two</div>',
            "one line\n\ntwo",
        ),
        (
            "<div class=sidebar-left><nav>x</nav><div><p>The whole story.</div></div>",
            "The whole story.",
        ),
        (
            "<div class=a><h2>Part</h2>" + "<div>long text</div>" * 5,
            "Part" + "\n\nlong text" * 5,
        ),
        ("<nav><a href=/>Home</a></nav><footer>Imprint</footer>", ""),
    ],
    ids=range(12),
)
def test_html_parsing_matches_browser_behaviour(page, text):
    assert extract_text(page) == text


def test_parses_many_unclosed_iframes_in_single_pass():
    assert extract_text("<p>" + "<iframe>word " * 200_000) == " ".join(
        ["word"] * 200_000
    )


def test_wrappers_are_partition_independent_and_bounded_in_size(spark, rng):
    pages = [
        (
            n,
            "http://A.example/",
            generate_page_and_article(rng, TEMPLATES["meaningless"])[0],
        )
        for n in range(40)
    ]
    pages += [
        (
            n,
            "http://b.example/",
            f"<div class={generate_text(rng, 1)}{generate_text(rng, 1)}>text {n}</div>",
        )
        for n in range(40, 80)
    ]
    pages_df = make_df(spark, pages, "pages")
    wrappers_df = infer_wrappers(pages_df, max_nodes=50)
    assert collect_sorted_rows(wrappers_df) == collect_sorted_rows(
        infer_wrappers(pages_df.repartition(5), max_nodes=50)
    )
    host_wrappers = [
        (host, decode(wrapper))
        for host, wrapper in wrappers_df.select("host", "wrapper").collect()
    ]
    assert [
        wrapper.pages for host, wrapper in host_wrappers if host == "a.example"
    ] == [40]
    assert (
        sum(wrapper.pages for host, wrapper in host_wrappers if host == "b.example")
        == 40
    )
    assert all(wrapper.size() <= 50 for _, wrapper in host_wrappers)
    assert collect_sorted_rows(
        extract_main_text(pages_df.filter("page_id = 79"), wrappers_df), "text"
    ) == [("text 79",)]


def make_slug(number):
    return "".join(chr(ord("a") + int(digit)) for digit in f"{number:04}")


def make_divs(count):
    return "".join(
        f"<div class=x{make_slug(index)}>entry</div>" for index in range(count)
    )


def extract_single_host_texts(spark, cases):
    pages_df = make_df(
        spark,
        [(n, "http://a.example/", page) for n, (page, _) in enumerate(cases)],
        "pages",
    )
    return [
        row.text
        for row in sorted(
            extract_main_text(pages_df).select("page_id", "text").collect()
        )
    ]


def test_oversized_page_does_not_affect_other_pages(spark, rng):
    cases = [
        generate_page_and_article(rng, TEMPLATES["meaningless"]) for _ in range(25)
    ]
    oversized_page = make_divs(1500)
    assert len(list(build_merged_wrapper(oversized_page).walk())) > 3000
    cases.append((oversized_page, extract_text(oversized_page)))
    assert extract_single_host_texts(spark, cases) == [text for _, text in cases]


def test_unique_section_ids_do_not_affect_extraction(spark, small_pieces, rng):
    template = TEMPLATES["meaningless"]
    cases = [generate_page_and_article(rng, template) for _ in range(25)]
    article_template = template.replace('<div class="e">', "<article>").replace(
        "again.</div></div>", "again.</div></article>"
    )
    for index in range(2000):
        cases.append(
            generate_page_and_article(
                rng,
                article_template.replace(
                    "{body}", f"<section id=x{make_slug(index)}>{{body}}</section>"
                ),
            )
        )
    assert extract_single_host_texts(spark, cases) == [text for _, text in cases]


def test_aligns_pages_with_oversized_template(spark, rng):
    cases = [
        generate_page_and_article(
            rng, f"<nav>{make_divs(1500)}</nav>" + TEMPLATES["meaningless"]
        )
        for _ in range(12)
    ]
    assert extract_single_host_texts(spark, cases) == [text for _, text in cases]


def test_handles_edge_case_rows(spark, rng):
    page, text = generate_page_and_article(rng, TEMPLATES["semantic"])
    paragraphs = [generate_text(rng, 8) for _ in range(20_000)]
    long_page = "<article><p>" + "<p>".join(paragraphs)
    pages = [
        (1, None, page),
        (2, "no host", page),
        (None, "//a.example", None),
        (3, "//a.example", ""),
        (4, "//a.example", long_page),
    ]
    pages += [(5, "https://copies.example/", page)] * 4
    result = extract_main_text(make_df(spark, pages, "pages"))
    assert collect_sorted_rows(result, "page_id", "text") == sort_rows(
        [(1, text), (2, text), (None, ""), (3, ""), (4, "\n\n".join(paragraphs))]
        + [(5, text)] * 4
    )
    assert extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], "pages")).collect() == []
