"""URL filtering: host and path rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms in one pass over the URL, its
percent-encoded characters decoded. A hit counts if no letter or digit touches it. Each distinct
term adds its weight once, and words of offers such as "free download" do so together; a URL is blocked when the sum reaches ``REJECT``, so one strict term or
several distinct soft terms block it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.text import ascii_lower


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
REJECT = 2
STRICT = ("porn", "porno", "xxx", "hentai", "warez", "keygen", "phishing", "malware", "escorts")
SOFT = ("adult", "sex", "nude", "casino", "poker", "betting", "slots", "torrent", "crack", "cracked", "serial", "viagra", "pills", "loan", "bonus", "cam", "dating", "hot", "free", "download")
#: Soft terms that also stand side by side in harmless addresses; however many, they add the weight of one.
OFFERS = frozenset({"free", "download", "serial", "bonus", "hot"})
TERMS = {term: REJECT for term in STRICT} | {term: 1 for term in SOFT}


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def find_rule(rules: dict[str, list[Rule]], host: str, path: str) -> Rule | None:
    """The longest rule for the host or a domain above it whose path starts ``path``; of two as long, the longer host."""
    labels = host.split(".")
    domains = (".".join(labels[i:]) for i in range(len(labels)))
    fitting = (r for d in domains for r in rules.get(d, ()) if path.startswith(r.path))
    return max(fitting, key=lambda r: (len(r.name), len(r.host)), default=None)


def automaton(terms: dict[str, float], together: frozenset[str] = OFFERS):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term, weight in terms.items():
        found.add_word(term, (term, "" if term in together else term, weight))
    found.make_automaton()
    return found


def weight(found, url: str) -> float:
    """Summed weight of the distinct terms that stand free in ``url``, those of offers counted as one."""
    url = unquote(url).lower()
    hits = {}
    for end, (term, name, value) in found.iter(url):
        start = end - len(term) + 1
        if not (url[start - 1 : start].isalnum() or url[end + 1 : end + 2].isalnum()):
            hits[name] = max(value, hits.get(name, 0))
    return sum(hits.values())


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, terms: dict[str, float] = TERMS, reject: float = REJECT, key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every URL.

    A rule decides where one fits; else the vocabulary does. A NULL URL has an
    empty host and path and is allowed. Every row gives one row; other columns
    are not read.
    """
    by_host: dict[str, list[Rule]] = {}
    for r in rules:
        by_host.setdefault(r.host, []).append(r)

    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        words = automaton(terms)
        for hosts, paths, urls in batches:
            out = []
            for h, p, u in zip(hosts, paths, urls):
                r = find_rule(by_host, h, p)
                out.append((r.name, r.verdict) if r else (None, "block" if terms and weight(words, u) >= reject else "allow"))
            yield pd.DataFrame(out, columns=["rule", "verdict"])

    decide = F.pandas_udf(verdicts, "rule string, verdict string")
    address = F.coalesce(F.col(url), F.lit(""))
    parts = pages.select(F.col(key), url_host(address).alias("host"), url_path(address).alias("path"), address.alias("_url"))
    return parts.withColumn("_said", decide("host", "path", "_url")).select(key, "host", "path", "_said.rule", "_said.verdict")
