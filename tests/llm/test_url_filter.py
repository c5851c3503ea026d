import random
import re
from urllib.parse import unquote

import pytest

from adtally.llm.url_filter import OFFERS, TERMS, Rule, automaton, find_rule, judge, weight

CASES = [
    ("http://a.Example.ORG/es/x?q", "a.example.org", "/es/x", "example.org/es/", "block"),
    ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://x.com/de/#a/b", "x.com", "/de/", "com/de/", "block"),
    ("http://x.net/free-casino", "x.net", "/free-casino", None, "block"),
    ("http://x.net/freecasino/free", "x.net", "/freecasino/free", None, "allow"),
    ("http://x.net/free/free/free", "x.net", "/free/free/free", None, "allow"),
    ("http://x.net/a?t=porn", "x.net", "/a", None, "block"),
    ("http://x.net/?q=free%20porn", "x.net", "/", None, "block"),
    ("http://x.net/%63asino%2Fpoker", "x.net", "/%63asino%2Fpoker", None, "block"),
    ("http://x.net/free/download", "x.net", "/free/download", None, "allow"),
    ("http://x.net/download/serial/manual", "x.net", "/download/serial/manual", None, "allow"),
    ("http://x.net/100%/%zz%ff", "x.net", "/100%/%zz%ff", None, "allow"),
    ("http://x.net/popcorn", "x.net", "/popcorn", None, "allow"),
    ("no scheme/porn", "", "", None, "block"),
    ("ÉX://É.net/A", "É.net", "/A", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, c[0], "h") for i, c in enumerate(CASES)], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in judge(pages).collect()}
    assert found == {i: c[1:] for i, c in enumerate(CASES)}


def test_no_rows(spark):
    assert judge(spark.createDataFrame([], "page_id long, url string")).columns == ["page_id", "host", "path", "rule", "verdict"]
    assert judge(spark.createDataFrame([], "page_id long, url string")).count() == 0


@pytest.mark.parametrize(("path", "name"), [("/abcd", "b.c/abc"), ("/ab", "a.b.c/"), ("", None)])
def test_longest_rule_wins_and_then_the_longer_host(path, name):
    rules = {"b.c": [Rule("block", "b.c", "/abc"), Rule("block", "b.c", "/ab")], "a.b.c": [Rule("allow", "a.b.c", "/")]}
    found = find_rule(rules, "a.b.c", path)
    assert (found and found.name) == name


def test_terms_against_a_plain_search():
    # every term is looked for by a pattern of its own
    rng, found = random.Random(1), automaton(TERMS)
    parts = [*TERMS, "a", "7", "é", "/", "-", "%20", "%41", "?", "XXX", "Free"]
    for _ in range(2000):
        url = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        terms = {t for t in TERMS if re.search(rf"(?<![^\W_]){t}(?![^\W_])", unquote(url).lower())}
        assert weight(found, url) == sum(TERMS[t] for t in terms - OFFERS) + bool(terms & OFFERS), url
