import html
import os
import random
import re
from itertools import count

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import bag, create_documents_df, random_text
from tripmill.llm.dom import ParsedPage
from tripmill.llm.extraction import (
    PruningConfig,
    extract_main_text,
    build_site_style_tree,
)
from tripmill.llm.queries import style_tree_extraction


def create_pages_df(spark, rows):
    return create_documents_df(spark, rows, "page_id long, url string, html string")


def extract_content_texts(markup):
    return [
        text
        for element, text in ParsedPage("site", markup).blocks
        if not element.furniture
    ]


# Synthetic HTML, some of it intentionally malformed.
@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p><i>f<p>g</i> h", ["a bc d e", "f", "g h"]),
        (
            "<P>&lt;p&gt; &amp;amp; &#233;&#x41; &copy &am 1 < 2</P>",
            ["<p> &amp; éA © &am 1 < 2"],
        ),
        (
            '<head><title>t</title><script>x="</p>"</script><style>p{}</style><p>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<a title='x > y' href=/>a</a><ul><li>b<li>c<ol><li>d</ol></ul>e<hr>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        ("<table><tr><td class=menu>a<td>b<tr><th>c</table>", ["b", "c"]),
        (
            "<p hidden>a</p><div style='display: none'><p>b</div><button>c</button><svg><text>d</text></svg>e",
            ["e"],
        ),
        (
            "<header>a</header><article><header><h1>b</h1></header>c<footer>d</footer></article>",
            ["b", "c"],
        ),
        (
            "<div id=userComments><article>a</article></div><div class='shadow has-sidebar'>b</div>",
            ["b"],
        ),
        (
            "<form><nav>a</nav><main>b<form>c</form></main></form><div role=banner>d</div>",
            ["b"],
        ),
        ("<form><nav>a</nav><div><h1>b</h1>the story</div></form>", ["b", "the story"]),
        (
            "<div class=content-sidebar-wrap><h1>a</h1>the story<div class=sidebar>b</div></div>",
            ["a", "the story"],
        ),
        ("<nav>a</nav><form><h1>Sign in</h1>to read on</form>", []),
        ("<div class=sidebar><h1>a</h1><nav>b</nav></div>the story", ["the story"]),
        ("<header><h1>the site</h1><nav>a</nav></header>", []),
        ("<h2 id=comments-in-python>a</h2><p class=cookie-notice>b", ["a"]),
        (
            "<div>a</div><div><article><h1>b</h1><div>c</div></article></div>",
            ["b", "c"],
        ),
        ("<div>the story</div><article><h1>a</h1></article>", ["the story", "a"]),
        ("<span hidden><p>a</span>b", ["b"]),
        ("<p>a</p><p>b <a href='cut", ["a", "b"]),
        ("<div>" * 5000 + "a<nav>b</nav>", ["a"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=count(),
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert extract_content_texts(markup) == blocks


@given(
    st.lists(
        st.sampled_from(
            [*"<>/'\"= &a", *"<p> </p> <li> <b> </b> <td> </div> <head> <!--".split()]
        )
    )
)
def test_malformed_html_yields_nonempty_whitespace_normalized_blocks(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_content_texts("".join(fragments))
    )


def test_importance_matches_hand_computed_entropies(spark):
    bodies = [
        f"<div>same</div><div>{'<p>x' if n < 2 else f'<h2>{n}'}</div>" for n in range(4)
    ]
    tree_df = build_site_style_tree(
        create_pages_df(
            spark, [(n, "http://a.example/", body) for n, body in enumerate(bodies)]
        )
    )
    varying_node_importance = (1 - 0.9**2) * 0.5 + 0.9**2 * 0.75
    expected = [
        (0.0, 0.0, 0.0, True),
        (0.0, None, 0.9 * varying_node_importance / 2, False),
        (0.5, 0.75, varying_node_importance, False),
    ]
    actual = (
        tree_df.orderBy("importance")
        .select("presentation", "content", "importance", "noise")
        .collect()
    )
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("use_markup", [True, False])
@pytest.mark.usefixtures("as_if_large")
def test_learns_template_per_host_without_semantic_markup(spark, use_markup):
    rng, rows, expected = random.Random(16), [], {}
    ads = [random_text(rng, 8) for _ in range(3)]
    legal_notice = random_text(rng, 30)
    for page_id in range(60):
        article = [
            "Summary",
            *(random_text(rng, 12) for _ in range(rng.randrange(1, 6))),
        ]
        blocks = article if page_id % 10 else ["Copied", "text"]
        body = "".join(f"<p>{block}</p>" for block in blocks)
        header = f"<div class=a><ul><li>Home<li>News</ul></div><div class=b>{rng.choice(ads)}</div>"
        markup = f"{header}<div><div class=c>{body}<div class=d>Tell a friend</div></div></div><div>{legal_notice}</div>"
        rows.append(
            (
                page_id,
                f"http{'s' * (page_id % 2)}://{rng.choice(['a', 'A'])}.example:80/{page_id}",
                markup,
            )
        )
        expected[page_id] = "\n".join(blocks)
    rows.append((60, "http://b.example/", f"<div></div><div>{legal_notice}</div>"))
    extracted_df = extract_main_text(
        create_pages_df(spark, rows), PruningConfig(use_markup=use_markup)
    )
    assert {row.page_id: row.text for row in extracted_df.collect()} == expected | {
        60: legal_notice
    }


def test_extracts_expected_text_from_edge_case_pages(spark):
    long_text = random_text(random.Random(17), 200_000)
    cases = [
        (1, None, None, ""),
        (2, "http://a.example/", "", ""),
        (3, None, "<div>shared</div><div>one</div>", "shared\none"),
        (4, "no host", "<div>shared</div><div>two</div>", "shared\ntwo"),
        (None, "http://b.example/", "<nav>menu</nav>plain", "plain"),
        *[(5, "http://c.example/", "<div>all alike</div>", "all alike")] * 3,
        (
            6,
            "http://d.example/1",
            "<div>x</div><article>reprinted</article>",
            "x\nreprinted",
        ),
        (
            6,
            "http://d.example/2",
            "<div>y</div><article>reprinted</article>",
            "y\nreprinted",
        ),
        (7, "http://e.example/", f"<p>{long_text}<footer>end", long_text),
    ]
    extracted_df = extract_main_text(
        create_pages_df(spark, [case[:3] for case in cases])
    )
    assert bag(extracted_df) == bag(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(os.path.join(sample_dir, "pages.parquet")).to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert bag(style_tree_extraction(spark, sample_dir)) == bag(expected)
