"""Pages with very many open elements still give their text."""

import pytest

from phenospark.llm.wrappers import align, article_slots, expression, extract


@pytest.mark.parametrize("markup", [
    "<font>" * 10_000 + "{}",
    "<b><i>" * 5_000 + "{}",
    "<div>" * 10_000 + "{}" + "</div>" * 10_000,
    "<div><span>" * 3_000 + "{}" + "</span></div>" * 3_000,
])
def test_deep_markup(markup):
    """What follows the deep part is read at its own level again."""
    pages = [f"<nav>Menu</nav><article><p>Before {n}</p>{markup.format(f'deep {n}')}</article><footer>End {n}</footer>" for n in (1, 2)]
    wrapper = align(*map(expression, pages))
    for n, page in enumerate(pages, 1):
        assert extract(page, article_slots(wrapper)).split() == ["Before", str(n), "deep", str(n)]
