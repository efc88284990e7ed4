"""URL filtering: explicit host and path rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms in one pass over a URL.
A term counts where no letter or digit touches it. One strict term rejects a
URL, and so do several different soft ones. Some terms are strict in a host only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Terms in English, German, French and Spanish, spelled as in URLs: without accents. Blanks separate the forms of
# a term, which count once. A hyphen also stands for `_`, `+` and `.`.

# One of these is enough to reject a URL.
STRICT = {
    "adult": (
        "porn porno pornos porns pornography pornographie pornografie pornografia pornographic pornstar pornstars",
        "xxx", "x-rated", "hentai", "camgirl camgirls camgirlz", "camsex sexcam sexcams", "escorts", "milf milfs",
        "blowjob blowjobs", "gangbang gangbangs", "creampie creampies", "bukkake", "hardcore-sex", "sextape sextapes",
        "sexchat sexchats", "sexshop sexshops", "fickfilme fickfilm", "nutten", "pute putes", "putas", "follando",
        "nackte-frauen", "femmes-nues", "mujeres-desnudas",
        "hot-girls hot-babes hot-singles chicas-calientes",
    ),
    "gambling": (
        "onlinecasino onlinecasinos online-casino online-casinos casino-online casinos-online casino-en-ligne",
        "sportsbook sportsbooks", "sportwetten", "paris-sportifs", "apuestas-deportivas", "tragaperras tragamonedas",
        "spielautomaten", "machines-a-sous machine-a-sous", "freespins free-spins", "slot-machine slot-machines",
    ),
    "drugs": (
        "viagra viagras", "cialis", "levitra", "buy-xanax", "buy-oxycodone", "buy-cocaine", "buy-weed", "potenzmittel",
        "drogen-kaufen", "comprar-drogas", "acheter-drogue acheter-drogues",
    ),
    "malware": (
        "malware malwares", "phishing", "warez", "torrents", "keygen keygens", "ransomware", "botnet botnets",
        "keylogger keyloggers", "spyware", "cracked-software", "serialz", "crackz",
    ),
    "advertising": (
        "adserver adservers ad-server ad-servers", "adclick adclicks", "popunder popunders", "doubleclick",
        "adtrack adtracker adtrackers adtracking ad-track ad-tracker ad-trackers ad-tracking",
        "ads-track ads-tracker ads-trackers ads-tracking", "clicktrack clicktracker click-tracker click-tracking",
    ),
}
# One of these is enough in a host, as sites are named after what they offer. Elsewhere it is a soft term.
HOST = {
    "adult": (
        "adult adults adulte adultes adulto adultos", "erotic erotica erotik erotique erotico eroticos eroticas",
        "sex sexe sexo sexy", "nude nudes nackt nackte nue nues desnuda desnudas", "escort", "fetish fetisch fetiche",
        "striptease stripper strippers",
    ),
    "gambling": (
        "casino casinos kasino kasinos", "poker", "roulette ruleta", "blackjack", "gamble gambling gluecksspiel",
        "apuesta apuestas", "bookmaker bookmakers buchmacher",
    ),
}
# Each of these also occurs in harmless URLs; several together do not. Words that meet in shops or news are one term.
SOFT = {
    "adult": ("dating", "naked", "hookup hookups", "swinger swingers"),
    "gambling": (
        "bet bets betting", "wette wetten", "slot slots", "jackpot jackpots", "bingo",
        "lottery lotteries lotto lotterie loterie loteries loteria loterias",
        "win wins winner winners gewinn gewinne gewinnen gagner ganar", "bonus bonuses boni bonos",
    ),
    "drugs": (
        "pharmacy pharmacies apotheke apotheken pharmacie pharmacies farmacia farmacias drug drugs droge drogen",
        "pill pills pille pillen pilule pilules pastilla pastillas", "steroid steroids steroide esteroides",
        "cannabis weed", "xanax", "tramadol",
        "no-prescription without-prescription rezeptfrei sans-ordonnance sin-receta",
    ),
    "malware": (
        "crack cracks cracked", "hack hacks hacked", "trojan trojans trojaner troyano troyanos",
        "serials", "torrent", "nulled", "pirated raubkopie raubkopien",
    ),
    "advertising": (
        "ad ads advert adverts werbung publicite publicidad anuncios", "banner banners", "popup popups",
        "click clicks klick klicks clic clics", "spam spams spammer spammers", "farm farms",
    ),
    "lures": (
        "free gratis kostenlos gratuit gratuits gratuite gratuites", "prize prizes premios",
        "cheap cheapest discount buy billig billige rabatt kaufen acheter barato baratos barata baratas comprar",
        "loan loans payday kredit kredite prestamo prestamos",
    ),
}
# Terms inside these do not count.
HARMLESS = (
    "adult-education", "adult-learning", "adult-literacy", "adult-social-care", "adult-care", "young-adult",
    "young-adults", "sex-education", "same-sex", "free-software",
)

STRICT_TERMS, HOST_TERMS, SOFT_TERMS = (tuple(chain(*terms.values())) for terms in (STRICT, HOST, SOFT))
HOST_PART = re.compile(r"://[^/?#]*")
HYPHENS = str.maketrans("_+.", "---")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, all its subdomains, and the paths that start with `path`."""

    verdict: str
    host: str
    path: str


def host_of(url: str) -> Column:
    """From the first `://` to the next `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """From the end of the host to the next `?`, `#` or the end; empty without `://`."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class Vocabulary:
    """Counts the distinct strict and soft terms of a URL."""

    def __init__(self, strict: Iterable[str], soft: Iterable[str], in_host: Iterable[str], harmless: Iterable[str]):
        self.automaton = ahocorasick.Automaton()
        for kind, terms in (("soft", soft), ("host", in_host), ("strict", strict), ("harmless", harmless)):
            for term in terms:
                for form in term.lower().split():
                    self.automaton.add_word(form, (len(form), term, kind))
        if len(self.automaton):
            self.automaton.make_automaton()

    def count(self, url: str) -> tuple[int, int]:
        """(strict, soft) terms found between characters that are neither letters nor digits."""
        url = url.lower()
        host = HOST_PART.search(url)
        host_end, url, found = host.end() if host else 0, url.translate(HYPHENS), []
        for last, (size, term, kind) in self.automaton.iter(url) if len(self.automaton) else ():
            start, end = last + 1 - size, last + 1
            if not (url[max(start - 1, 0):start].isalnum() or url[end:end + 1].isalnum()):
                found.append((start, end, term, kind))
        harmless = [(start, end) for start, end, _, kind in found if kind == "harmless"]
        terms = {(term, kind == "strict" or kind == "host" and end <= host_end) for start, end, term, kind in found
                 if not any(a <= start and end <= b for a, b in harmless)}
        strict = {term for term, is_strict in terms if is_strict}
        return len(strict), len({term for term, _ in terms} - strict)


def longest_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule that fits, looked up by the host and each domain above it."""
    fitting, domain = [], host
    while domain:
        fitting += [rule for rule in rules.get(domain, ()) if path.startswith(rule.path)]
        domain = domain.partition(".")[2]
    return max(fitting, key=lambda rule: len(rule.host) + len(rule.path), default=None)


def url_verdict(rules: Iterable[Rule] = (), strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS,
                soft_limit: int = 2, in_host: Iterable[str] = HOST_TERMS,
                harmless: Iterable[str] = HARMLESS) -> Callable[..., Column]:
    """A column function: (url, host, path) to struct(rule, verdict, strict_terms, soft_terms).

    A fitting rule decides; otherwise the URL is blocked if it holds a strict
    term or at least `soft_limit` different soft terms. A null URL holds no
    term and is allowed. `rule` is the host and path of the rule, or null.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)
    strict, soft, in_host, harmless = tuple(strict), tuple(soft), tuple(in_host), tuple(harmless)

    @F.arrow_udf("rule string, verdict string, strict_terms int, soft_terms int")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(strict, soft, in_host, harmless)
        for batch in batches:
            out = []
            for url, host, path in zip(*(column.to_pylist() for column in batch), strict=True):
                rule = longest_rule(host or "", path or "", by_host)
                n_strict, n_soft = vocabulary.count(url or "")
                bad = n_strict > 0 or n_soft >= soft_limit
                out.append({"rule": rule and rule.host + rule.path, "strict_terms": n_strict, "soft_terms": n_soft,
                            "verdict": rule.verdict if rule else BLOCK if bad else ALLOW})
            yield pa.array(out, pa.struct([("rule", pa.string()), ("verdict", pa.string()),
                                           ("strict_terms", pa.int32()), ("soft_terms", pa.int32())]))

    return judge
