"""Tests for main-text extraction. All sites and pages are synthetic, and some are deliberately malformed."""

import html
import random
import re
import time
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from revmart.llm.containers import outline
from revmart.llm.extraction import extract_main_text, learn_host_paths
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tests.query_plans import final_plan

SCHEMA = "page_id long, url string, html string"
MENU = "<ul><li><a href=/>Home</a><li><a href='/news'>News</a><li><a href=\"/a>b\">About us</a></ul>"

TEMPLATES = {
    "plain.test": """<header><h1>Site</h1><p>{noise}</header><nav>{menu}</nav><main><article><header>{title}
        <p>By someone</header>{text}<footer>{noise}</footer></article><section id=comments>{comments}</section></main>
        <aside>{noise}</aside><div role=dialog>{noise}</div><footer>{noise}</footer>""",
    "named.test": """<div class="page has-sidebar"><div class=cookieNotice>{noise}</div>
        <div id=post-{number} class="tag-ads-{number} post">{title}<div class=ad_slot>{noise}</div>{text}{menu}
        <form><p>{noise}<input></form></div><div class=comment-list>{comments}</div></div>""",
    "obscure.test": """<div class=c0>{menu}</div><div class=c1>{title}{text}</div><div class=c2>{comments}</div>
        <div class=c3>{noise}</div>""",
    "grid.test": """<form><div class=row><div class=col-8>{title}{text}</div><div class=col-4>{comments}</div></div>
        </form>""",
    "old.test": """<TABLE><TR><TD>{menu}<TD CLASS=Body>{title}{text}<TR><TD>{noise}</TABLE>""",
}


def generate_page(rng, template, page_id):
    """Return (HTML, expected text). Every fourth article is short, so its comments outscore it without other signals."""
    is_short = page_id % 4 == 0
    blocks = [
        prose(rng, 4),
        *(
            prose(rng, 3 if is_short else 60) + "<&>"
            for _ in range(1 if is_short else 6)
        ),
    ]
    title, *paragraphs = map(html.escape, blocks)
    body = template.format(
        title=f"<h1>{title}</h1>",
        text="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        comments="".join(f"<div><p>{prose(rng, 40)}</p></div>" for _ in range(5)),
        noise=prose(rng, 20),
        menu=MENU,
        number=page_id,
    )
    page = f"<!doctype html><title>Title</title><style>p {{}}</style><body class=page-{page_id}>{body}</body>"
    return page, "\n".join(" ".join(block.split()) for block in blocks)


@pytest.fixture(scope="module")
def crawl():
    """Generate pages for one host per template, plus one host that uses two templates."""
    rng = random.Random(1)
    sites = [
        *TEMPLATES.items(),
        *(("both.test", TEMPLATES[host]) for host in ("obscure.test", "grid.test")),
    ]
    page_specs = enumerate(site for site in sites for _ in range(12))
    return [
        (n, f"https://{host}/{n}", *generate_page(rng, template, n))
        for n, (host, template) in page_specs
    ]


def extract_without_template(source):
    blocks, ((_, _, spans), *_) = outline(source)
    return "\n".join(
        block for start, size in spans for block in blocks[start : start + size]
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("max_broadcast", [1000, 0], ids=["broadcast", "shuffled"])
def test_host_consensus_extracts_every_article_even_when_page_heuristics_fail(
    frame, configure, crawl, max_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with mock.patch("revmart.llm.extraction.MAX_BROADCAST_HASHES", max_broadcast):
        extracted_df = extract_main_text(
            with_conflicting_columns(frame(SCHEMA, [row[:3] for row in crawl]))
        )
    assert_rows(
        extracted_df.drop("path"),
        [(page_id, url, text, True) for page_id, url, _, text in crawl],
    )
    assert ("Exchange hashpartitioning" in final_plan(extracted_df)) == (
        max_broadcast == 0
    )
    assert (
        sum(extract_without_template(page) != text for _, _, page, text in crawl) >= 12
    )


def test_path_vote_counts_match_reference(frame, crawl):
    votes, seen = {}, {}
    for _, url, page, _ in crawl:
        for rank, (path, score, _) in enumerate(outline(page)[1]):
            key = url.split("/")[2], path
            votes[key], seen[key] = votes.get(key, 0) + (rank == 0), seen.get(
                key, 0
            ) + (score > 0)
    host_paths = collect_rows(
        learn_host_paths(frame(SCHEMA, [row[:3] for row in crawl])).drop(
            "is_fixed", "position"
        )
    )
    assert host_paths.keys() == {
        (*key, n, seen[key])
        for key, n in votes.items()
        if n >= 2 and 3 * n >= seen[key]
    }
    assert {
        ("named.test", "body>div.page>div.post.post-#", 12, 12),
        ("both.test", "body>div.c1", 9, 12),
    } < set(host_paths)


def test_learned_paths_apply_to_a_new_page_by_normalised_host(frame, crawl):
    page, text = generate_page(random.Random(2), TEMPLATES["obscure.test"], 0)
    urls = [
        "HTTP://user@Obscure.Test:8080?page=1",
        "//obscure.test",
        "https://other.test/",
        "obscure.test",
        None,
    ]
    paths_df = learn_host_paths(frame(SCHEMA, [row[:3] for row in crawl]))
    extracted_df = extract_main_text(
        frame(SCHEMA, [(page_id, url, page) for page_id, url in enumerate(urls)]),
        paths_df,
    )
    assert [
        (row.text == text, row.by_consensus) for row in sorted(extracted_df.collect())
    ] == [(is_known, is_known) for is_known in (True, True, False, False, False)]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("just  text\n", "just text"),
        (
            "<p> a&nbsp;&amp;amp;\t&#x1F600;&eacute <b>b</b>c &am<i>p; 1 < 2",
            "a &amp; 😀é bc &amp; 1 < 2",
        ),
        ("<p><b>one<br>two<p>three</i></div><hr>four", "one\ntwo\nthree\nfour"),
        (
            "a<script>b = '</p>'</SCRIPT ><!-- <p>c --><script src=x />d<svg><text>e</text></svg><?f?>",
            "ad",
        ),
        (
            "<p hidden>a<p style='DISPLAY: none'>b<p>c<button>d</button><span aria-hidden=true>e</span>",
            "c",
        ),
        (
            "<p class=ad>buy<p class='lead shadow'>read <a href=x>this</a> or <a href=y>that</a>",
            "read this or that",
        ),
        (
            "<ul><li>one<li class=promo>two<li>three</ul><table><tr><td>4<td>5</table>",
            "one\nthree\n4\n5",
        ),
        (
            "<main><section><p>one</section><section id=how-to-share><p>two two two</section>",
            "one\ntwo two two",
        ),
        (
            "<div><h1>A</h1><div class=t>long part</div><nav>x</nav><div class=t>b</div></div>",
            "A\nlong part\nb",
        ),
        (
            "<div class=page-with-sidebar><p>a <span class='x ad-link'>b</span><i class=added>c</i>",
            "a c",
        ),
        (
            "<div><h1>Title</h1><p>brief</div><div>a notice that is longer</div>",
            "Title\nbrief",
        ),
        (
            "<article><header><h2>A</h2>today</header>b<h3 class=section-header>C</h3>d",
            "A\nb\nC\nd",
        ),
        ("<nav>never closed<main>article", "article"),
        ("<nav>menu</nav><footer><div>only furniture</div></footer>", ""),
        ("cut off<a href='", "cut off"),
        ("\ufeffa&#" + "9" * 5000 + ";", "a\ufffd"),
    ],
    ids=range(16),
)
def test_single_page_extraction(source, text):
    assert extract_without_template(source) == text


ARTICLE = "<h1>Title</h1><p>The text of the article.</p>"
REMARK = "<p>" + "A reader goes on and on. " * 9
ARTICLE_WITHOUT_H1 = ARTICLE.replace("h1", "h2")
PAGE_LAYOUTS = {
    "a form around the page": f"<form><div id=menu>a</div><div id=content>{ARTICLE_WITHOUT_H1}</div></form>",
    "a frame named after its sidebar": f"<div class=content-sidebar-wrap><article>{ARTICLE_WITHOUT_H1}</article><aside>a</aside>",
    "a menu without an end": f"<nav>{MENU}<article>{ARTICLE}</article><footer>a</footer>",
    "a state among the classes": f"<article class='post comments-open'>{ARTICLE_WITHOUT_H1}</article>",
    "a named article's header": "<div class=post><header><h1>Title</h1>today</header>The text of the article.",
    "comments by a service": f"<main>{ARTICLE}<div id=disqus_thread>{REMARK}",
    "comments by microdata": f"<article>{ARTICLE}<div itemprop=comment>{REMARK}",
    "comments by heading": f"<article>{ARTICLE}<section><h2>2 Comments</h2><article>{REMARK}",
    "labelled parts": f"<article>{ARTICLE}<div aria-label=Advertisement>Buy</div><section aria-label=Comments>{REMARK}",
    "names without gaps": f"<article>{ARTICLE}<div class=adbox>Buy</div><div class=cookiebar>Agree</div>",
    "controls without a form": f"<article>{ARTICLE}<label>Name</label><fieldset><legend>Poll",
    "nameless text beside main": f"<div role=main>{ARTICLE_WITHOUT_H1}</div><div class=x>{REMARK}",
    "nameless text beside an article": f"<main><article>{ARTICLE}</article><div class=x>{REMARK}",
    "a sidebar with content": f"<div class=x>{ARTICLE}</div><div class=sidebar-left><div class=content>{REMARK}",
    "a teaser with a title": f"<div class=x>{ARTICLE}</div><aside><article><h1>Other</h1>{REMARK}",
    "a form with content": f"<div class=x>{ARTICLE}</div><form><div class=content>{REMARK}",
    "a site's title and motto": f"<div id=main><h1>Site</h1><p>Motto<article>{ARTICLE_WITHOUT_H1}</article><div class=x>a",
}


@pytest.mark.parametrize("source", PAGE_LAYOUTS.values(), ids=PAGE_LAYOUTS)
def test_separates_article_from_boilerplate(source):
    assert extract_without_template(source) == "Title\nThe text of the article."


@pytest.mark.parametrize(
    "template",
    [
        "<div class=story><h1>a</h1><div class=lead>b</div><div class=text>{}</div><div class=end>c</div></div>",
        "<main><h1>a</h1><p>b<div class=text>{}</div><p>c</main>",
        "<div id=content><h1>a</h1><div>b</div><div>{}</div><div>c</div></div>",
        "<div class=post><h1>a</h1><table><tr class=header><th>b<tr><td>{}<td>c</table></div>",
        "<article><h1>a</h1><h2 id=discussion>b</h2><p>{}<h2 id=related-work>c</h2></article>",
    ],
)
def test_keeps_short_article_blocks_next_to_a_long_block(template):
    long_text = " ".join(["long"] * 99)
    assert (
        extract_without_template(template.format(long_text)) == f"a\nb\n{long_text}\nc"
    )


def test_path_learned_from_one_template_does_not_capture_boilerplate_in_another(frame):
    flat = f"<main>{ARTICLE}</main>"
    nested = f"<main><article>{ARTICLE}</article><div class=x>{REMARK}</div></main>"
    pages_df = frame(
        SCHEMA,
        [
            (page_id, "//a.test", page)
            for page_id, page in enumerate([flat] * 5 + [nested] * 2)
        ],
    )
    assert_rows(
        extract_main_text(pages_df).select("text", "path", "by_consensus").distinct(),
        [
            ("Title\nThe text of the article.", path, True)
            for path in ("body>main", "body>main>article")
        ],
    )


NOTICE = "Alle Angaben sind ohne Gewähr, und der Nachdruck ist untersagt. "
BOILERPLATE_TEMPLATES = {
    "inside.test": f"<article>{{title}}<div class=hinweis>{NOTICE}</div>{{text}}</article>",
    "beside.test": f"<div class=c1>{{title}}{{text}}</div><div class=c2>{{comments}}</div><div class=c3>{NOTICE * 400}",
    "nested.test": f"<div class=c1>{{title}}{{text}}<div class=c3><h3>Hinweis</h3><div class=c4>{NOTICE * 400}",
}


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("max_broadcast", [1000, 0], ids=["broadcast", "shuffled"])
def test_host_boilerplate_is_removed_and_gets_no_votes(frame, crawl, max_broadcast):
    rng = random.Random(3)
    page_specs = enumerate([*BOILERPLATE_TEMPLATES.items()] * 13, 1000)
    rows = crawl + [
        (n, f"https://{host}/{n}", *generate_page(rng, template, n))
        for n, (host, template) in page_specs
    ]
    with mock.patch("revmart.llm.extraction.MAX_BROADCAST_HASHES", max_broadcast):
        extracted_df = extract_main_text(
            with_conflicting_columns(frame(SCHEMA, [row[:3] for row in rows]))
        )
    assert_rows(
        extracted_df.drop("path"),
        [(page_id, url, text, True) for page_id, url, _, text in rows],
    )


def test_keeps_duplicate_articles_short_labels_and_partially_shared_text(frame):
    notice, indices = NOTICE.strip(), range(20)
    articles_by_host = {
        "copies.test": [("Title", notice, "text") for _ in indices],
        "labels.test": [(f"Title {n}", "Ingredients", f"text {n}") for n in indices],
        "mostly.test": [
            (f"Title {n}", notice if n else notice.upper(), f"text {n}")
            for n in indices
        ],
        "few.test": [(f"Title {n}", notice, f"text {n}") for n in range(3)],
    }
    template = "<article><h1>{}</h1><div class=lead>{}</div><p>{}</article><div class=x>visitor {}</div>"
    page_specs = enumerate(
        (host, blocks)
        for host, articles in articles_by_host.items()
        for blocks in articles
    )
    rows = [
        (n, f"//{host}", template.format(*blocks, n), "\n".join(blocks))
        for n, (host, blocks) in page_specs
    ]
    extracted_df = extract_main_text(frame(SCHEMA, [row[:3] for row in rows]))
    assert_rows(
        extracted_df.select("page_id", "text"),
        [(page_id, text) for page_id, _, _, text in rows],
    )


def test_repeated_paragraph_does_not_remove_other_text_on_the_same_path(frame):
    rows = [
        (n, "//a.test", f"<article><h1>Title {n}</h1><div>text {n}</div><div>{NOTICE}")
        for n in range(20)
    ]
    extracted_df = extract_main_text(frame(SCHEMA, rows)).select("page_id", "text")
    assert_rows(
        extracted_df, [(n, f"Title {n}\ntext {n}\n{NOTICE.strip()}") for n in range(20)]
    )


@given(
    st.lists(
        st.sampled_from(
            sorted({*re.findall("<[^>]*>|[^<]+", "".join(PAGE_LAYOUTS.values()))})
        ),
        max_size=40,
    )
)
def test_arbitrary_markup_yields_paths_with_ordered_in_bounds_spans(fragments):
    blocks, paths = outline("".join(fragments))
    assert paths
    for _, _, spans in paths:
        offsets = [
            0,
            *(offset for start, size in spans for offset in (start, start + size)),
            len(blocks),
        ]
        assert offsets == sorted(offsets)


@pytest.mark.parametrize(
    "piece",
    [
        "<div class=a>x",
        "</b><p><b>",
        "<a href='",
        "<!--",
        "<script>",
        "<a b=",
        "<",
        "&#",
    ],
)
def test_parses_adversarial_html_in_linear_time(piece):
    start_time = time.process_time()
    outline(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_a_very_long_page(frame):
    paragraphs = [f"paragraph {i}" for i in range(100_000)]
    rows = [
        (0, None, None),
        (1, "", ""),
        (2, "https://a.test", "<nav>menu</nav>"),
        (None, "https://a.test", " "),
    ]
    rows += [(3, "https://a.test", "<article>twice")] * 2 + [
        (4, "https://a.test", "<article></article>stray")
    ]
    extracted_df = extract_main_text(
        frame(
            SCHEMA, [*rows, (5, "https://a.test", f"<article>{'<p>'.join(paragraphs)}")]
        )
    )
    empty_rows = [(page_id, "") for page_id in (0, 1, 2, None, 4)]
    assert_rows(
        extracted_df.select("page_id", "text"),
        [*empty_rows, (3, "twice"), (3, "twice"), (5, "\n".join(paragraphs))],
    )
