"""Judging web addresses before their pages are read: listed sites first, then the words in the address.

Rules allow or block sites and parts of them.  An address that no rule fits is
judged by its vocabulary.  A strict term rejects it alone; soft terms, which
also stand in many harmless addresses, only when several different ones meet.
One Aho-Corasick pass finds all terms, however long the lists are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms that hardly ever stand in the address of a page worth reading.
STRICT_TERMS = (
    "bukkake", "camgirls", "casino", "casinos", "escorts", "gangbang", "hentai", "milf", "phentermine", "porn", "porno", "pornos",
    "sexcam", "sexcams", "sexshop", "viagra", "warez", "webcamsex", "xnxx", "xvideos", "xxx",
)
# Terms that name junk only in company: adult sites, betting, pills, loans, advertising and made-up link pages.
SOFT_TERMS = (
    "adult", "ads", "babes", "bet", "bets", "betting", "bonus", "cams", "cheap", "clicks", "crack", "dating", "deals", "diet", "erotic",
    "escort", "farm", "free", "girls", "hot", "jackpot", "keygen", "links", "loan", "loans", "meds", "naked", "nude", "offer", "payday",
    "pharmacy", "pills", "poker", "popup", "promo", "replica", "serial", "sex", "sexy", "slots", "spam", "torrent", "track", "tracker",
    "win", "x",
)

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_FOUND = pa.struct(
    [
        ("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string()),
        ("strict_terms", pa.list_(pa.string())), ("soft_terms", pa.list_(pa.string())),
    ]
)
_SPARK_FOUND = "host string, path string, rule string, verdict string, strict_terms array<string>, soft_terms array<string>"


def host_and_path(url: str | None) -> tuple[str, str]:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, A to Z in lower case, and from there up to ``?`` or ``#``."""
    rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class SiteRules:
    """Verdicts on sites and parts of them, such as ``("block", "example.com/en/")``.

    A rule fits its host and all hosts below it, where the path starts with the
    rule's.  The longest one decides, of equally long ones that with the longer
    host.  Of two verdicts on the same place the later one holds.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        self.by_host: dict[str, dict[str, str]] = {}
        for verdict, place in rules:
            host, slash, path = place.partition("/")
            self.by_host.setdefault(host.translate(_LOWER), {})[slash + path] = verdict

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The rule that decides and its verdict, or nothing twice."""
        best, rule, verdict = (0, 0), None, None
        while host:
            for start, own in self.by_host.get(host, {}).items():
                if path.startswith(start) and (len(host) + len(start), len(host)) > best:
                    best, rule, verdict = (len(host) + len(start), len(host)), host + start, own
            host = host.partition(".")[2]
        return rule, verdict


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    """One automaton per vocabulary and worker process."""
    found = ahocorasick.Automaton()
    for kind, terms in ((1, soft), (0, strict)):
        for term in terms:
            found.add_word(term, (kind, term))
    found.make_automaton()
    return found


def terms_in(address: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[list[str], list[str]]:
    """The different strict and soft terms of a lower-case address, with no ASCII letter right before or after them."""
    found: tuple[dict[str, None], dict[str, None]] = ({}, {})
    padded = f" {address} "
    for end, (kind, term) in _automaton(strict, soft).iter(address) if strict or soft else ():
        before, after = padded[end + 1 - len(term)], padded[end + 2]
        if not ("a" <= before <= "z" or "a" <= after <= "z"):
            found[kind][term] = None
    return list(found[0]), list(found[1])


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = (), url: str = "url", out: str = "url_filter",
    strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, soft_limit: int = 2,
) -> DataFrame:
    """Add ``out``, a struct of host, path, the rule that fits, the verdict and the terms found, to every row.

    The verdict is that of the longest rule (see ``SiteRules``).  Without one,
    it is ``block`` if host and path hold a strict term or ``soft_limit``
    different soft ones, else ``allow``.  A term that is both strict and soft
    is strict.  Query and fragment are not searched: they hold tracking codes
    of the page that linked here.  An address that is null or lacks ``://``
    has an empty host and path and is allowed.  Rows are judged one by one, so
    repeated ones get equal verdicts; a column named ``out`` is replaced.
    """
    sites, strict_terms, soft_terms = SiteRules(rules), tuple(strict), tuple(soft)

    def judged(address: str | None) -> tuple:
        host, path = host_and_path(address)
        rule, verdict = sites.longest(host, path)
        hard, mild = terms_in(host + path.translate(_LOWER), strict_terms, soft_terms)
        if verdict is None:
            verdict = "block" if hard or len(mild) >= soft_limit else "allow"
        return host, path, rule, verdict, hard, mild

    @F.arrow_udf(_SPARK_FOUND)
    def found(addresses: pa.Array) -> pa.Array:
        return pa.array(map(judged, addresses.to_pylist()), _FOUND)

    return pages.select(*[c for c in pages.columns if c != out], found(F.col(url)).alias(out))
