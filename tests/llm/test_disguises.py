"""Disguised personal data is found where it stands.  All addresses and numbers here are made up for the test."""

import pytest

from variantframe.llm.personal_data import disguised_spans, plain_spans


@pytest.mark.parametrize("text, found", [
    ("call plus 1 415 555 0123 now", "plus 1 415 555 0123"),
    ("write john at mail.example dot com now", "john at mail.example dot com"),
    ("jo​hn@exa⁠mple.com is it", "jo​hn@exa⁠mple.com"),
    ("jane@mail.exa­mple.com", "jane@mail.exa­mple.com"),
    ("look at example dot com", "look at example dot com"),
])
def test_disguised_identifiers(text, found):
    (start, _, end), = disguised_spans(text, plain_spans(text))
    assert text[start:end] == found


@pytest.mark.parametrize("text", ["two plus two is four", "meet at noon", "a​b", "plus 12 more", "the dot at the end"])
def test_ordinary_words_are_no_identifiers(text):
    assert disguised_spans(text, plain_spans(text)) == []
