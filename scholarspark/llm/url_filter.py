"""URL filter: listed rules first, then a classifier on the characters of host and path.

Everything runs as built-in Spark expressions. The classifier is a logistic
regression on hashed character n-grams, fitted to a small table of labelled
URLs; its weights become one constant array in the scoring expression.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.operators.components import saved

BUCKETS = 4096
GRAM = 4

# Made-up examples of unwanted sites and pages (label 1) ...
BLOCKED = """
casino-royal.test/slots casino-online.test/play vegas-casino.test/bonus grand-casino.test/en/1 mega-jackpot-win.test/spin
free-spins.test/casino bets-live.test/odds poker-bets.test/en/7 sport-bets.test/bonus bets365.test/
cheap-meds.test/pills buy-pills.test/order pills-shop.test/en/4 diet-pills.test/buy pills-online.test/discount
adult-videos.test/watch adult-cams.test/live xxx-videos.test/en/9 adult-dating.test/x hot-adult.test/video
spam-links.test/seo link-farm.test/links seo-spam.test/en/3 spam-mail.test/send content-farm.test/articles
ads-server.test/click ads-network.test/pixel banner-ads.test/en/2 click-track.test/pixel popup-ads.test/show
casino.test poker-room.test roulette-casino.test bets.test top-bets.test bingo-bonus.test
pills.test generic-pills.test pharmacy-sale.test adult.test adult-chat.test adult-shop.test
spam.test bulk-spam.test link-spam.test article-farm.test ads.test mobile-ads.test ads-exchange.test user-track.test
malware-crack.test/download free-crack.test/keygen phishing-login.test/verify payday-loans.test/fast free-loans.test/apply
""".split()
# ... and of ordinary ones (label 0).
ALLOWED = """
library.test/catalogue university.test/research/papers museum.test/exhibitions city-council.test/services weather.test/forecast
www.news.test/en/2024 blog.gardening.test/en/17 m.recipes.test/de/35.html history.test/fr/201 www.physics.test/en/88
blog.travel.test/es/54/ mathematics.test/en/4.html nature.test/en/913 www.health.test/de/61 books.test/fr/77
m.music.test/en/505 art.test/es/12 www.theatre.test/en/31 another.test/en/128 thoughts.test/en/64
blog.letters.test/fr/8 stories.test/de/442 www.there.test/en/95 others.test/en/1024 m.station.test/en/256
nation.test/en/73 blog.inner.test/de/19 engineering.test/en/340 www.reading.test/en/11 teaching.test/fr/620
a.test b.test/ c.test/en/ bad-weather.test/de/ examples.test/de/1 www.a-to-z.test/fr/ x.test/index.html
blog.weather.test/en/5 m.theatre.test/de/8 www.another.test/es/6 m.brother.test/en/21 www.father.test/fr/3 gathering.test/en/9
motion.test/de/2 www.question.test/en/14 possible.test/en/7 m.month.test/es/4 north.test/en/18 blog.earth.test/fr/16
m.shore.test/en/42 the-daily.test/en/33 forest.test/en/500 www.table.test/es/86 open-data.test/datasets
""".split()

# Words in the names of unwanted sites, by kind ...
UNWANTED_WORDS = """
casino poker roulette slots jackpot bingo lottery bets betting gambling blackjack wager
pills meds viagra pharmacy steroids painkillers slimming
adult porn xxx cams escorts nude erotic hookup
ads adserver banner popup tracker track clicks pixel doubleclick affiliate
spam backlinks linkfarm seo bulkmail clickbait
loans payday forex malware phishing warez keygen cracks torrents replica counterfeit
""".split()
# ... and of ordinary ones, which stand beside them in names, too.
ORDINARY_WORDS = """
garden library museum school college science history travel kitchen cooking recipes market weather forest mountain river
island harbour bridge village city county council health doctor hospital family children parents music concert theatre
cinema film photo painting design fashion style house home living energy solar climate nature animal birds horse
football tennis running cycling sport fitness chess games puzzle toys book reading writer poetry letters journal daily
weekly news press radio media research physics chemistry biology medicine law justice finance bank insurance economy
business office startup software code linux data cloud network mobile phone camera car motor train airport hotel
camping beach wine coffee bakery farm flowers wood metal tools repair build architecture art craft vintage shop store
online portal forum wiki blog guide review club group team world global local first best new free top green blue
""".split()


def _site_names() -> list[tuple[str, float]]:
    """(name, label) of sites named by one of the words, or by one and an ordinary word in either order."""
    rows = []
    for label, words in ((1.0, UNWANTED_WORDS), (0.0, ORDINARY_WORDS)):
        for i, word in enumerate(words):
            other, another = (ORDINARY_WORDS[(i * step + 5) % len(ORDINARY_WORDS)] for step in (7, 11))
            rows += [(name, label) for name in (word, f"{word}-{other}", f"{another}-{word}", f"{word}{another}", f"www.{other}{word}")]
    return rows


# Paths that say nothing of a site: every host has them, so that its name must decide.
PLAIN_PATHS = ["", "/", "/en/1", "/de/1.html", "/fr/1/", "/es/1"]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in examples as (``url``, ``label``), their hosts with plain paths, and sites named by typical words."""
    rows = [("", 0.0)] * len(ALLOWED)  # no URL at all says nothing against a page
    for examples, label in ((BLOCKED, 1.0), (ALLOWED, 0.0)):
        rows += [(f"https://{u}", label) for u in examples]
        rows += [(f"https://{u.partition('/')[0]}{path}", label) for u in examples for path in PLAIN_PATHS]
    rows += [(f"https://{name}.test{PLAIN_PATHS[i % len(PLAIN_PATHS)]}", label) for i, (name, label) in enumerate(_site_names())]
    return spark.createDataFrame(rows, "url string, label double")


def host(url: str) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: str) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(url: str) -> Column:
    """Buckets of the distinct character n-grams of host and path; digits all count as 0.

    The top-level domain is left out: the same name under another one is judged alike.
    """
    name = F.regexp_replace(host(url), r"\.[^.]*$", "")
    text = F.concat(F.lit("^"), F.regexp_replace(F.concat(name, F.lower(path(url))), "[0-9]+", "0"), F.lit("$$$"))
    at = F.sequence(F.lit(1), F.greatest(F.length(text) - (GRAM - 1), F.lit(1)))
    return F.array_distinct(F.transform(at, lambda i: F.pmod(F.xxhash64(F.substring(text, i, F.lit(GRAM))), F.lit(BUCKETS)).cast("int")))


def train(labelled: DataFrame) -> list[float]:
    """Fit to (``url``, ``label`` 1: block, 0: allow); returns the bias and then the weight of each bucket.

    Rows with a null label are left out. Without both labels, all weights are
    zero and every URL is allowed.
    """
    known = labelled.where("label is not null")
    if known.select("label").distinct().count() < 2:
        return [0.0] * (BUCKETS + 1)
    grams = saved(known.select("label", _grams("url").alias("grams")))  # else they are made anew for every bucket
    buckets = F.sequence(F.lit(0), F.lit(BUCKETS - 1))
    rows = grams.select("label", array_to_vector(F.transform(buckets, lambda b: F.array_contains("grams", b).cast("double"))).alias("features"))
    model = LogisticRegression(regParam=0.001, maxIter=50, standardization=False).fit(rows.coalesce(1))
    return [float(model.intercept), *map(float, model.coefficients)]


def judge(pages: DataFrame, weights: list[float], rules: list[tuple[str, str]], *, url: str = "url", block_above: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` (``allow`` or ``block``) to every row.

    A rule is a verdict and a host with a path, such as ``("block", "net/")``.
    It fits the host and its subdomains if the path begins with the rule's; the
    longest fitting rule decides. Without one, ``rule`` is null and the
    classifier decides, at a ``block_score`` above ``block_above``. A null URL or one without ``://`` has
    an empty host and path and is judged by these. Existing columns of these names are replaced.
    """
    parsed = pages.withColumns({"host": host(url), "path": path(url)})

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + rest)

    longest = sorted(rules, key=lambda r: -len(r[1]))
    rule = F.coalesce(*[F.when(fits(r), F.lit(r)) for _, r in longest], F.lit(None).cast("string"))
    bias, table = weights[0], F.array(*map(F.lit, weights[1:]))
    total = F.aggregate(_grams(url), F.lit(bias), lambda sum_, bucket: sum_ + F.element_at(table, bucket + 1))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for v, r in longest], F.when(F.col("block_score") > block_above, "block").otherwise("allow"))
    return parsed.withColumn("rule", rule).withColumn("block_score", 1 / (1 + F.exp(-total))).withColumn("verdict", verdict)
