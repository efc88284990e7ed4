from codecensus.llm import jobs
from codecensus.llm.url_filter import host_of, path_of, url_verdict

# Made-up addresses; (url, host, path, rule, verdict).
CASES = [
    (None, "", "", None, "allow"),
    ("no-scheme.org/es/", "", "", None, "allow"),
    ("http://A.Example.ORG/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://badexample.org/es/1", "badexample.org", "/es/1", "org/", "allow"),
    ("http://org/x", "org", "/x", "org/", "allow"),
    ("http://x.org?porn", "x.org", "", None, "block"),
    ("http://x.com/fr/casino-bonus-porn", "x.com", "/fr/casino-bonus-porn", "com/fr/", "allow"),
    ("http://x.com/de/", "x.com", "/de/", "com/de/", "block"),
    ("http://x.net/a\nb://c/d", "x.net", "/a\nb://c/d", None, "allow"),
    ("http://x.net/sussex-middlesex", "x.net", "/sussex-middlesex", None, "allow"),
    ("http://x.net/casino/casino", "x.net", "/casino/casino", None, "allow"),
    ("http://x.net/casino/BONUS", "x.net", "/casino/BONUS", None, "block"),
    ("http://xxx.net", "xxx.net", "", None, "block"),
    ("", "", "", None, "allow"),
]


def test_rules_and_vocabulary(spark):
    pages = spark.createDataFrame([(i, c[0], "clash") for i, c in enumerate(CASES)], "id int, url string, host string")
    found = url_verdict(jobs.URL_RULES)
    rows = (pages.select("id", "url", host_of("url").alias("host"), path_of("url").alias("path"))
            .select("*", found("url", "host", "path").alias("found")).orderBy("id").collect())
    assert [(r["url"], r["host"], r["path"], r["found"]["rule"], r["found"]["verdict"]) for r in rows] == CASES


# Made-up addresses by what the vocabulary should say of them.
UNWANTED = [
    "http://free-bets.net/en/1", "https://adult-x.net/7", "http://ads-track.net/",
    "http://www.grandcasinos.kasino.net/", "http://news.net/billige-pillen", "http://a.net/paris-sportifs/bonus",
    "http://b.net/apuestas_gratis", "http://poker.night.net/", "http://c.net/wetten/kostenlos",
    "http://d.net/?q=keygens", "http://e.net/pharmacie+pilules", "http://click-tracker.net/p",
    "http://f.net/videos/pornos", "http://erotik.g.net/", "http://h.net/prestamos-baratos",
]
WANTED = [
    "http://adult-education.net/courses", "http://school.net/adult-literacy", "http://shop.net/buy/cheap-shoes",
    "http://health.net/pharmacy/drugs", "http://town.net/farm/", "http://essex.net/trackers",
    "http://bank.net/loans/payday", "http://film.net/casino", "http://blog.net/young-adult/books?ref=x",
    "http://run.net/track/free", "http://sport.net/bet/bets",
]


def test_vocabulary_by_category_and_language(spark):
    pages = spark.createDataFrame([(url,) for url in UNWANTED + WANTED], "url string")
    found = pages.select("url", url_verdict()("url", host_of("url"), path_of("url")).alias("found")).collect()
    assert {r["url"] for r in found if r["found"]["verdict"] == "block"} == set(UNWANTED)


def test_no_pages_and_no_terms(spark):
    pages = spark.createDataFrame([("http://xxx.net/porn", "xxx.net", "/porn")], "url string, host string, path string")
    judge = url_verdict(strict=(), soft=())
    assert pages.select(judge("url", "host", "path").alias("found")).first()["found"]["verdict"] == "allow"
    assert pages.limit(0).select(judge("url", "host", "path")).count() == 0
