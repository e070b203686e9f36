"""Tests for main-text extraction on synthetic websites."""

import random
import re
from collections import Counter
from functools import cache
from os.path import commonprefix
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import rows
from tests.llm.corpus import documents, sort_rows
from tillmark.llm.alignment import find_lcs_indices
from tillmark.llm.html_lines import extract_page_lines
from tillmark.llm.page_differencing import extract_main_text

SCHEMA = "page_id long, url string, html string"


def make_unmarked_page(section: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish the template from the article."""
    lines = [
        f"Welcome to {section}",
        "Sign in today",
        *paragraphs,
        f"The {section} desk",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_content_lines(html: str) -> list[str]:
    return [line.text for line in extract_page_lines(html) if not line.is_furniture]


def reference_differencing(pages: list[tuple], n_neighbors: int) -> dict[str, str]:
    """Map one host's unmarked HTML pages to their main text by comparing all duplicate clusters."""
    url_paths = {}
    for page_id, url, html in sorted(
        pages, key=lambda page: (urlsplit(page[1]).path, page[0])
    ):
        url_paths.setdefault(html, urlsplit(url).path)
    lines = {html: extract_content_lines(html) for html in url_paths}
    doc_freq = Counter(
        line for page_lines in lines.values() for line in set(page_lines)
    )

    def get_cluster_key(html: str) -> str:
        freq_cutoff = max(
            3, 0.8 * len(lines), *(doc_freq[line] for line in lines[html])
        )
        content = [line for line in lines[html] if doc_freq[line] < freq_cutoff]
        duplicated = [line for line in content if doc_freq[line] > 1]
        return (
            max(duplicated, key=len)
            if len("".join(duplicated)) > 0.8 * len("".join(content))
            else html
        )

    def find_template_indices(html: str, candidates: list[str]) -> list[int]:
        representatives = {}
        for other in candidates:
            representatives.setdefault(cluster_keys[other], other)
        target = representatives[cluster_keys[html]]
        ordered_pages = list(representatives.values())

        def get_distance(other: str) -> tuple:
            prefix = commonprefix([url_paths[target], url_paths[other]])
            return -len(prefix), abs(
                ordered_pages.index(other) - ordered_pages.index(target)
            )

        neighbors = sorted(
            (other for other in ordered_pages if other != target), key=get_distance
        )[:n_neighbors]
        votes = Counter(
            i for x in neighbors for i in find_lcs_indices(lines[target], lines[x])
        )
        template = [
            lines[target][i] for i in sorted(votes) if votes[i] == len(neighbors)
        ]
        return (
            []
            if cluster_keys[html] in template
            else find_lcs_indices(lines[html], template)
        )

    cluster_keys = {html: get_cluster_key(html) for html in lines}
    texts = {}
    for html, page_lines in lines.items():
        same_layout_pages = [
            x
            for x in lines
            if (lines[x][0], lines[x][-1]) == (page_lines[0], page_lines[-1])
        ]
        template_indices = find_template_indices(
            html, list(lines)
        ) + find_template_indices(html, same_layout_pages)
        texts[html] = "\n".join(
            [line for i, line in enumerate(page_lines) if i not in template_indices]
            or page_lines
        )
    return texts


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p> a\n\t b&nbsp;<i>c</i>d &amp;lt; &#233;&#x1F34E; 1 < 2",
            ["a b cd &lt; é\U0001f34e 1 < 2"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<P><b>one<br><p>two</b></i><li>three<li>four",
            ["one", "two", "three", "four"],
        ),
        ('<p title="a > b">text<img alt=\'>\'></p><p>cut <a href="x', ["text", "cut"]),
        (
            "<nav>m</nav><header>h</header><p>a</p><aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<div class="ad-2">x</div><div id="comments"><p>c</div><p class="read">a<p hidden>b',
            ["a"],
        ),
        (
            "<p>teaser</p><article><header><h1>T</h1></header><p>a <button>Like</button></article>",
            ["T", "a"],
        ),
        (
            '<form><div class="with-sidebar"><main><p>a</main><div class="sidebar">s</div>',
            ["a"],
        ),
        (
            '<div><a href="/">Home</a> <a href="/a">About</a></div><p>See <a href="/b">this</a>',
            ["See this"],
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        (
            '<article class="post tag-social"><p>a</article><article class=comment><p>c',
            ["a"],
        ),
        (
            '<h2 id="social-impact">a</h2><h2 id=cookies>b</h2><section id="related-work"><p>c'
            '</section><div class="related-posts">x</div><div id="cookie-notice"><p>y',
            ["a", "b", "c"],
        ),
        (
            "<main><p>story</main><article><h1>Teaser</h1><p>A longer text</article>",
            ["story"],
        ),
        (
            "<main><p>story<article><p>A longer teaser</article>",
            ["story", "A longer teaser"],
        ),
        (
            "<div>An unmarked story</div><article><p>Teaser",
            ["An unmarked story", "Teaser"],
        ),
        (
            '<p>a <a title="a hidden gem" alt="x class=ad">b</a><p style=display:none>c',
            ["a b"],
        ),
        (
            "<header>Site</header><main><header><h1>Headline</h1></header><p>a",
            ["Headline", "a"],
        ),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}233; &#{'0' * 5000};", ["\ufffd é \ufffd"]),
    ],
    ids=range(18),
)
def test_extracts_content_lines_from_markup(html, expected):
    assert extract_content_lines(html) == expected


@settings(database=None, deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def compute_lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        matched = compute_lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(matched, compute_lcs_length(i + 1, j), compute_lcs_length(i, j + 1))

    positions = find_lcs_indices(left, right)
    remaining = iter(right)
    assert len(positions) == compute_lcs_length(0, 0) and positions == sorted(
        set(positions)
    )
    assert all(left[position] in remaining for position in positions)


@pytest.mark.parametrize("block_pages", [4, 256])
def test_removes_section_specific_templates(spark, block_pages):
    pages, expected = [], []
    for page_id in range(45):
        section = ("news", "sport", "shop")[page_id % 3]
        article_lines = [f"Story {page_id}", f"Body {page_id}"]
        url = (
            f"https://{'A' if page_id % 2 else 'a'}.example.org/{section}/{page_id}?x=1"
        )
        pages.append((page_id, url, make_unmarked_page(section, *article_lines)))
        expected.append((page_id, "\n".join(article_lines), 3))
    extracted = extract_main_text(
        documents(spark, pages, SCHEMA), block_pages=block_pages
    )
    assert rows(extracted, "page_id", "text", "n_shared_lines") == expected


def test_preserves_duplicate_articles_and_quoted_lines(spark):
    article = "A long story that two addresses of the site both serve in full"
    pages = [
        (n, f"http://a.example.org/{n}", make_unmarked_page("news", article))
        for n in (1, 2)
    ]
    pages += [
        (
            3,
            "http://a.example.org/3",
            make_unmarked_page("news", "It ends as it began:", "Welcome to news"),
        )
    ]
    html_with_quote = (
        "<article><p>Page {0}</p><p>A saying.</p><div>Follow us</div></article>"
    )
    pages += [
        (n, f"http://b.example.org/{n}", html_with_quote.format(n)) for n in (4, 5)
    ]
    assert rows(
        extract_main_text(documents(spark, pages, SCHEMA)), "page_id", "text"
    ) == [
        (1, article),
        (2, article),
        (3, "It ends as it began:\nWelcome to news"),
        (4, "Page 4\nA saying."),
        (5, "Page 5\nA saying."),
    ]


@pytest.mark.parametrize(
    ("copies", "address", "block_pages"),
    [(6, "{}", 256), (40, "{}", 4), (1000, "5?ref={}", 256)],
)
def test_removes_template_from_consecutive_duplicate_pages(
    spark, copies, address, block_pages
):
    article = "A long story that many addresses of the site all serve in full"
    pages, expected = [], []
    for host in ("exact", "near", "alone"):
        for i in range(copies):
            article_lines = [article] if host != "near" else [article, f"Visit {i}"]
            url = f"http://{host}.example.org/{address.format(i)}"
            pages.append((len(pages), url, make_unmarked_page("news", *article_lines)))
            all_lines = [
                "Welcome to news",
                "Sign in today",
                *article_lines,
                "The news desk",
            ]
            expected.append("\n".join(all_lines if host == "alone" else article_lines))
        if host != "alone":
            other_article = "Another story altogether"
            pages.append(
                (
                    len(pages),
                    f"http://{host}.example.org/z",
                    make_unmarked_page("news", other_article),
                )
            )
            expected.append(other_article)
    extracted = extract_main_text(
        documents(spark, pages, SCHEMA), block_pages=block_pages
    )
    assert rows(extracted, "page_id", "text") == list(enumerate(expected))


def test_removes_host_wide_boilerplate_regardless_of_length_or_markup(spark):
    footer = "All rights reserved. " * 40
    paragraphs = [f"Paragraph {n}" for n in range(10)]
    sites = {
        "footer": [
            (make_unmarked_page("news", f"Story {n}", footer), f"Story {n}")
            for n in range(6)
        ],
        "notice": [
            (f"<article><p>Story {n}<p>Subscribe today", f"Story {n}") for n in range(3)
        ],
        "copies": [
            (make_unmarked_page("news", *lines), "\n".join(lines))
            for lines in [
                *[paragraphs] * 12,
                *[paragraphs[6:] + paragraphs[:6]] * 2,
                ["Other"],
            ]
        ],
    }
    cases = [(host, *page) for host, site in sites.items() for page in site]
    pages = [
        (n, f"http://{host}.org/{n:02}", html)
        for n, (host, html, _) in enumerate(cases)
    ]
    extracted = extract_main_text(documents(spark, pages, SCHEMA))
    assert rows(extracted, "page_id", "text") == [
        (n, page[2]) for n, page in enumerate(cases)
    ]


@pytest.mark.parametrize(("partners", "block_pages"), [(2, 1000), (3, 4)])
def test_blockwise_extraction_matches_full_host_reference(spark, partners, block_pages):
    rng, pages = random.Random(partners), []
    for article_id in range(24):
        host, section = rng.choice("ab"), rng.choice(["news", "sport", "shop"])
        n_edits = rng.choice([0, 1, 2, 5])
        banner = f"Banner {rng.randrange(2)}"
        for copy_index in range(rng.choice([1, 1, 3, 11, 30])):
            paragraphs = [f"Paragraph {i} of story {article_id}" for i in range(12)]
            for i in rng.sample(range(12), n_edits):
                paragraphs[i] = f"Edit {i} of page {len(pages)}"
            html = make_unmarked_page(
                section,
                banner,
                f"The rather long headline of story {article_id}",
                *paragraphs,
            )
            pages.append(
                (
                    len(pages),
                    f"http://{host}.example.org/{section}/{article_id}/{copy_index}",
                    html,
                )
            )
    pages += pages[::17]
    expected_texts = {}
    for host in ("//a.", "//b."):
        expected_texts |= reference_differencing(
            [page for page in pages if host in page[1]], partners
        )
    extracted = extract_main_text(
        documents(spark, pages, SCHEMA), partners, block_pages
    )
    assert rows(extracted, "page_id", "text") == sorted(
        (n, expected_texts[html]) for n, _, html in pages
    )


def test_removes_shared_templates_from_sample_pages_without_markup_hints(
    spark, sample_dir
):
    pages_table = pq.read_table(f"{sample_dir('sf0.1')}/pages.parquet")
    pages = [
        (page["page_id"], page["url"], page["html"]) for page in pages_table.to_pylist()
    ]
    tag_pattern = re.compile(r"(</?)(?:nav|ul|li|a|div|article|h1|footer)\b[^>]*>")
    unmarked_pages = [
        (page_id, url, tag_pattern.sub(r"\1div>", html)) for page_id, url, html in pages
    ]
    texts = dict(
        rows(
            extract_main_text(documents(spark, unmarked_pages, SCHEMA)),
            "page_id",
            "text",
        )
    )
    templates = [
        (
            urlsplit(url).hostname,
            *(line.text for line in extract_page_lines(html) if line.is_furniture),
        )
        for _, url, html in pages
    ]
    template_counts = Counter(templates)
    shared_template_pages = [
        page
        for page, template in zip(pages, templates)
        if template_counts[template] > 1
    ]
    n_cleaned = sum(
        texts[page_id] == "\n".join(extract_content_lines(html))
        for page_id, _, html in shared_template_pages
    )
    assert len(shared_template_pages) > 100 and n_cleaned > 0.9 * len(
        shared_template_pages
    )


def test_handles_edge_case_pages(spark):
    long_page_lines = [f"Line {i}" for i in range(20_000)]
    pages = [
        (1, "http://a.example.org/", None),
        (2, "http://a.example.org/", ""),
        (3, None, "<p>x"),
    ]
    pages += [
        (4, "http://[broken", "<p>x"),
        *[(None, "http://b.example.org", "\U0001f34e")] * 2,
    ]
    pages += [(5, "http://a.example.org/long", "<p>".join(long_page_lines))]
    texts = ["", "", "x", "x", "\U0001f34e", "\U0001f34e", "\n".join(long_page_lines)]
    expected = sort_rows(
        (*page[:2], text, len(text)) for page, text in zip(pages, texts)
    )
    extracted = extract_main_text(documents(spark, pages, SCHEMA))
    assert rows(extracted, "page_id", "url", "text", "n_chars") == expected
    assert extract_main_text(documents(spark, [], SCHEMA)).collect() == []
