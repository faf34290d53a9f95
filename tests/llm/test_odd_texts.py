"""Addresses, numbers and pages that are odd or were made to be slow; all are made up for the test."""

import re
import time

import numpy as np
import pytest

from vitrine.llm.page_text import main_text
from vitrine.llm.personal_data import find_base


def plain_spans(text):
    """The same patterns and conditions, one after another."""

    def luhn(digits):
        return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    return [(kind, *m.span()) for kind, pattern, good in rules for m in re.finditer(pattern, text) if good(m)]


def test_spans_equal_plain_patterns():
    random = np.random.default_rng(4)
    parts = ["a", "b.c", "@", "@", "x@y.z", ".", "..", "-", " ", "+", "+4", "0", "00", "7", "255", "256", "1.2.3.4", "(", ")", "é", "%", "4111 1111 1111 1111", "4111-1111", "12345", "\n"]
    for _ in range(20000):
        text = "".join(parts[k] for k in random.integers(0, len(parts), random.integers(1, 14)))
        assert find_base(text) == plain_spans(text), text


def test_long_runs_of_digits():
    assert find_base("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert find_base("9" * 5000 + ".1.1.1") == [] == find_base(None)


@pytest.mark.parametrize("attribute", ["title=it's", "title='a > b'", 'title="it\'s"', "data-x =  'y\"'", "it's", "a=b=c'"])
def test_quotes_in_tags(attribute):
    page = f"<p {attribute}>Second, here.</p><p>Don't lose this, please.</p>"
    assert main_text(page) == "Second, here.\nDon't lose this, please."


def test_unclosed_tags_and_comments():
    text = "<p>One, two, three.</p>"
    assert main_text(f"{text}<!-- > <p>gone</p>") == main_text(f"{text}<!-- gone") == "One, two, three."
    start = time.process_time()
    for tail in ("<a ", "<a b=", "<!", "<p x='", '="'):
        assert main_text(text + 100_000 * tail).startswith("One, two, three.")
    assert time.process_time() - start < 10
