"""Decide by its URL alone whether a page is worth fetching.

Rules for hosts and paths come first. Where none fits, gradient-boosted trees
decide from lexical features of the URL: lengths, depth, digit ratio, character
entropy, parameter counts, and how often labelled URLs under the same host
suffixes are unwanted. These statistics cover all labelled URLs; only the trees
are fitted on a sample.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.scratch import stored

LEXICAL = ("url_length", "host_length", "path_length", "host_labels", "path_depth", "digit_ratio", "hyphens",
           "entropy", "parameters")
#: A host's last labels whose URLs are counted together.
SUFFIX_LABELS = (1, 2, 3)
#: Labelled URLs are dealt into so many folds. In training, a URL's own fold doesn't count for its suffixes:
#: leaving out the URL alone would shift the mean by its label and so give the label away.
FOLDS = 4
FEATURES = (*LEXICAL, *(f"suffix_{n}" for n in SUFFIX_LABELS))
#: Words in a host name that label its URLs as unwanted when no labels are at hand.
UNWANTED_HOST_WORDS = ("adult", "ads", "adserver", "bet", "bets", "betting", "casino", "doubleclick", "escort", "gambling",
                       "payday", "pharmacy", "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "xxx")
#: Labelled URLs of each kind that the model is fitted on at most.
TRAINING_URLS = 10_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.org/fr/``, that fits; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def label_by_host_words(urls: DataFrame, words: tuple[str, ...] = UNWANTED_HOST_WORDS) -> DataFrame:
    """url and label: 1 if the host name has one of ``words`` as a part, else 0. Rows without a host are left out."""
    host = url_host(F.col("url"))
    return urls.where(host != "").select("url", F.arrays_overlap(
        F.split(host, r"[^a-z]+"), F.lit(list(words))).cast("int").alias("label"))


def host_suffix(url: Column, n: int) -> Column:
    """The last ``n`` labels of the URL's host, or all if it has fewer."""
    return F.substring_index(url_host(url), ".", -n)


def fold(url: Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(FOLDS)).cast("int")


def suffix_statistics(labelled: DataFrame) -> DataFrame:
    """suffix, without, total (the sum of labels) and n (the number of URLs) for each host suffix.

    URLs of the fold ``without`` aren't counted; FOLDS there counts all. The empty suffix has every URL.
    """
    suffixes = F.array_distinct(F.array(F.lit(""), *(host_suffix(F.col("url"), k) for k in SUFFIX_LABELS)))
    of_fold = labelled.select(F.explode(suffixes).alias("suffix"), fold(F.col("url")).alias("_fold"), F.col("label").cast("double")).groupBy(
        "suffix", "_fold").agg(F.sum("label").alias("total"), F.count("*").alias("n"))
    return of_fold.withColumn("without", F.explode(F.sequence(F.lit(0), F.lit(FOLDS)))).where("without <> _fold").groupBy("suffix", "without").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))


def lexical_features(url: str) -> list[float]:
    """The features of a URL that need no statistics."""
    host, _, rest = url.partition("://")[2].partition("/")
    path, _, query = rest.partition("#")[0].partition("?")
    counts = Counter(url)
    size = max(1, len(url))
    entropy = -sum(n / size * math.log2(n / size) for n in counts.values())
    digits = sum(n for c, n in counts.items() if c.isdigit())
    return [len(url), len(host), len(path), host.count(".") + 1, path.count("/"), digits / size, host.count("-"),
            entropy, query.count("&") + bool(query)]


def with_features(urls: DataFrame, suffixes: DataFrame, prior: float, labelled: bool = False) -> DataFrame:
    """Add a column for each of FEATURES, named ``_f_`` and the feature.

    ``suffixes`` are the suffix_statistics, and ``prior`` is the mean of all labels.
    For training URLs (``labelled``), those of the same fold don't count.
    """

    @F.pandas_udf(", ".join(f"{name} double" for name in LEXICAL))
    def lexical(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([lexical_features(url) for url in batch.fillna("")], columns=list(LEXICAL), dtype=float)

    joined = urls.withColumn("_without", fold(F.col("url")) if labelled else F.lit(FOLDS))
    for k in SUFFIX_LABELS:
        # Suffixes with more labels can't match; without them the statistics of short ones are small.
        known = suffixes.where(F.substring_index("suffix", ".", -k) == F.col("suffix")).toDF("_suffix", "_without", "_total", "_n")
        rate = (F.coalesce("_total", F.lit(0.0)) + prior) / (F.coalesce("_n", F.lit(0)) + 1)
        joined = (joined.withColumn("_suffix", host_suffix(F.col("url"), k)).join(known, ["_suffix", "_without"], "left")
                  .withColumn(f"_f_suffix_{k}", rate).drop("_suffix", "_total", "_n"))
    return joined.withColumn("_lexical", lexical("url")).select(
        *urls.columns, *(F.col(f"_lexical.{f}").alias(f"_f_{f}") for f in LEXICAL), *(f"_f_suffix_{k}" for k in SUFFIX_LABELS))


def assembled(featured: DataFrame) -> DataFrame:
    """Put the columns of with_features into one vector, ``_features``."""
    columns = [f"_f_{f}" for f in FEATURES]
    return VectorAssembler(inputCols=columns, outputCol="_features").transform(featured).drop(*columns)


class UrlModel:
    """Trees and suffix statistics fitted on labelled URLs."""

    def __init__(self, suffixes: DataFrame, prior: float, trees):
        self.suffixes, self.prior, self.trees = suffixes, prior, trees

    def predict(self, urls: DataFrame, name: str = "blocked") -> DataFrame:
        """Add ``name``: whether the URL is like those labelled 1.

        ``urls`` must not have the columns rawPrediction and probability.
        """
        if self.trees is None:
            return urls.withColumn(name, F.lit(self.prior == 1.0))
        scored = self.trees.transform(assembled(with_features(urls, self.suffixes, self.prior)))
        return scored.select(*urls.columns, (F.col("_blocked") == 1.0).alias(name))


def train(labelled: DataFrame, most: int = TRAINING_URLS, rounds: int = 10, depth: int = 4) -> UrlModel:
    """Fit a model on ``url`` and ``label`` (0 or 1).

    All URLs count for the host suffixes. The trees are fitted on the ``most`` URLs of
    each label with the smallest hashes. If only one label occurs, every URL gets it;
    without rows nothing is blocked.
    """
    clean = stored(labelled.where(F.col("url").isNotNull() & F.col("label").isin(0, 1)).select("url", "label").distinct(), "labelled-urls")
    suffixes = stored(suffix_statistics(clean), "host-suffixes")
    every = suffixes.where((F.col("suffix") == "") & (F.col("without") == FOLDS)).first()
    prior = every["total"] / every["n"] if every else 0.0
    if prior in (0.0, 1.0):
        return UrlModel(suffixes, prior, None)
    kinds = [clean.where(F.col("label") == k).orderBy(F.xxhash64("url"), "url").limit(most) for k in (0, 1)]
    sample = with_features(kinds[0].unionByName(kinds[1]), suffixes, prior, labelled=True)
    rows = sample.toPandas().sort_values(["label", "url"], ignore_index=True)  # at most 2 x most, in an order that doesn't vary
    trees = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_blocked", maxIter=rounds, maxDepth=depth, seed=1).fit(
        assembled(labelled.sparkSession.createDataFrame(rows)))
    return UrlModel(suffixes, prior, trees)


def judge_urls(pages: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """page_id, host, path, rule and verdict of every row.

    The verdict is the longest fitting rule's, or else the model's: ``block`` or
    ``allow``. Null URLs and URLs without ``://`` have an empty host and path.
    """
    judged = model.predict(pages.select("page_id", "url"))
    parts = judged.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "blocked")
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule")) if rules else F.lit(None)
    return ruled.select("page_id", "host", "path", "rule", F.coalesce(
        by_rule.cast("string"), F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))
