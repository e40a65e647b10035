"""Page text keeps whole articles, and nothing beside them."""

import pytest

from vendorscope.llm import pages

# Made up for the tests.
TEXT = "It was the best of times, and it was the worst of times for all of us in the city."
MORE = "The people of the town had much to say about it, but they said it in the evening."
BESIDE = f'<nav><a href="/">Home</a></nav><div class="ad">Buy it now, it is the best of all and it is on sale for you.</div><footer>{MORE}</footer>'


@pytest.mark.parametrize("page,want", [
    (f'<div class="layout has-sidebar"><p>{TEXT}</p></div>{BESIDE}', TEXT),
    (f'<div class="content"><h1 class="post-header">Title</h1><p>{TEXT}</p></div>{BESIDE}', f"Title {TEXT}"),
    (f'<header class="entry-header"><h1>Title</h1></header><p>{TEXT}</p>{BESIDE}', f"Title {TEXT}"),
    (f"<form>{BESIDE}<div><p>{TEXT}</p><p>{MORE}</p><p>{TEXT}</p></div></form>", f"{TEXT} {MORE} {TEXT}"),
    (f"<body><p>Closed today.</p>{BESIDE}</body>", "Closed today."),
    (f'<article><p>{TEXT}</p><p><a href="/x">{MORE}</a></p><p>Yes.</p></article>{BESIDE}', f"{TEXT} {MORE} Yes."),
    (f'<p>{TEXT}</p><p><a href="/x">{MORE}</a></p><p>{TEXT}</p>{BESIDE}', f"{TEXT} {MORE} {TEXT}"),
    (f'<div id="sidebar"><article><p>{TEXT}</p></article></div>{BESIDE}', TEXT),
    (f'<article><p>{TEXT}</p></article><aside><article><p>{MORE}</p></article></aside>', TEXT),
    (f'<article><header><h1>Title</h1></header><p>{TEXT}</p><div class="post-comments"><p>{MORE}</p></div>'
     f'<div class="shareButtons">Tell all of your friends</div><p hidden>{MORE}</p></article>', f"Title {TEXT}"),
    (f'<div class="site-header"><p>{MORE}</p></div><p data-id="menu">{TEXT}</p><section id="comments-area"><p>{MORE}</p></section>', TEXT),
    (f'<p>{TEXT}</p><ul><li><a href="/a">One more</a></li><li><a href="/b">Another</a></li></ul>', TEXT),
    (None, ""), ("", ""), ("<nav>only a menu</nav>", "")])
def test_article_of(page, want):
    assert pages.main_text(page) == want


def test_a_very_long_page():
    assert pages.main_text(f"<article>{f'<p>{TEXT}</p>' * 20_000}</article>") == " ".join([TEXT] * 20_000)
