"""Judging web addresses by rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character runs of host and
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
#: Lengths of the character runs.
RUNS = (4, 5)
#: Least chance of being unwanted at which an address is blocked.
BLOCKED_FROM = 0.7


@dataclass(frozen=True)
class Rule:
    """``verdict`` holds for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

#: Words that name unwanted sites (gambling, medicine spam, advertising, fraud), and words of ordinary sites.
_UNWANTED = "casino poker slots betting bets jackpot lottery pills viagra pharmacy ads adserver tracker track click banner popup spam farm scam cheap replica loans payday win prize free bonus xxx porn adult dating hack crack warez torrent".split()
_ORDINARY = "news library museum school garden weather city travel recipes science history music docs wiki journal health family sport university theatre forest river mountain market village kitchen letter winter summer thunder northern other nation station question brother another heathen shorten whether ember inland threading".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small training table (url, unwanted) of made-up addresses.

    Words are paired with others of their kind; ordinary sites are the more
    frequent ones.  Both kinds come under the same domains and paths, so that
    only names tell them apart.
    """
    ends = ("", "/", ".html", "?page=2", "?utm_source=feed", "#top")
    rows = []
    for unwanted, words, others in ((1, _UNWANTED, (0, 7)), (0, _ORDINARY, (0, 5, 9, 12, 17, 21))):
        for i, word in enumerate(words):
            for other in others:
                name = word if not other else f"{word}-{words[(i + other) % len(words)]}" if other % 2 else word + words[(i + other) % len(words)]
                for k, domain in enumerate(("com", "net", "org")):
                    for n, language in enumerate(("en", "de", "fr", "es"), i + other + k):
                        rows.append((f"https://{('', 'www.', 'blog.', 'm.')[n % 4]}{name}.example.{domain}/{language}/{(37 * n + 101 * i) % 1000}{ends[n % 6]}", unwanted))
    return spark.createDataFrame(rows, "url string, unwanted int")


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is null or has no ``://``."""
    column = F.col(url) if isinstance(url, str) else url
    parts = [F.coalesce(F.regexp_extract(column, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def _runs(host: Column, path: Column) -> Column:
    """The distinct character runs of both parts, marked by part."""
    parts = []
    for mark, part in (("h", F.concat(F.lit("^"), host, F.lit("$"))), ("p", F.concat(F.lit("^"), path, F.lit("$")))):
        for n in RUNS:
            parts.append(F.transform(F.regexp_extract_all(part, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)), lambda x, m=mark: F.concat(F.lit(m), x)))
    return F.array_distinct(F.concat(*parts))


def train_url_classifier(labelled: DataFrame) -> PipelineModel:
    """A classifier from rows (url, unwanted 0 or 1)."""
    rows = labelled.where("url is not null and unwanted is not null").select(_runs(*host_and_path("url")).alias("_runs"), F.col("unwanted").cast("double").alias("unwanted")).coalesce(1)
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_runs", outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", labelCol="unwanted", probabilityCol="_chances", rawPredictionCol="_raw", predictionCol="_class", regParam=1e-4, maxIter=40, standardization=False)
    return PipelineModel([hashing, regression.fit(hashing.transform(rows))])


def judge_urls(pages: DataFrame, classifier: PipelineModel, page_id: str = "page_id", url: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, unwanted) for every row of ``pages``.

    The longest rule that fits decides; else an address is blocked if the
    classifier's chance that it is unwanted reaches ``BLOCKED_FROM``.  One
    without a host is allowed.  ``unwanted`` is that chance.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    fits = [
        F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path), F.struct(F.lit(len(r.text)).alias("size"), F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict")))
        for r in rules
    ]
    rows = rows.withColumn("rule", F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size: int, text: string, verdict: string>"))
    rows = classifier.transform(rows.withColumn("_runs", _runs(F.col("host"), F.col("path"))))
    chance = F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("_chances")[1])
    rows = rows.select("page_id", "host", "path", "rule", chance.alias("unwanted"))
    verdict = F.coalesce(F.col("rule.verdict"), F.when(F.col("unwanted") >= BLOCKED_FROM, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", F.col("rule.text").alias("rule"), verdict.alias("verdict"), "unwanted")
