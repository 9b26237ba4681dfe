"""Allow or block pages by their address: by rules first, by a learned model for the rest."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm.linear import Rows, Training, hashed_rows, sample_labels, score_texts, train
from aerostar.llm.words import span_codes, text_buffer

GRAMS = (3, 4, 5)
ALLOWED_SCORE = 0.5


@dataclass(frozen=True)
class Rule:
    """Decides every address on ``host`` or below it whose path starts with ``path``."""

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

# Words in the names of sites that training data should not come from: gambling, adult
# content, pill shops, advertising and tracking, spam, fraud.
UNWANTED_SITES = (
    "casino", "poker", "jackpot", "slots", "betting", "bets", "roulette", "winbig", "adult", "porn", "xxx", "sexcam",
    "escort", "adult-dating", "adult-videos", "pills", "viagra", "pharma-discount", "cheap-meds", "adserver", "ads", "banner-clicks", "track", "tracker",
    "popunder", "spam", "linkfarm", "seo-links", "warez", "keygen", "payday-loan", "replica-watches",
)
WANTED_SITES = (
    "news", "daily-post", "library", "museum", "university", "school", "science", "physics", "history", "archive",
    "journal", "review", "weather", "recipes", "kitchen", "garden", "travel", "city-guide", "maps", "transport",
    "football", "chess", "music", "theatre", "cinema", "books", "poetry", "language", "dictionary", "wiki", "docs",
    "software", "forum", "questions", "health", "hospital", "council", "parliament", "law", "court", "bank", "economy",
    "farming", "forest", "rivers", "birds", "astronomy", "engineering", "homework", "family", "community", "workshop",
    "photography", "painting", "walking", "cycling", "railway", "harbour", "energy", "climate",
)


def example_addresses(spark: SparkSession) -> DataFrame:
    """The labelled addresses that the model learns from by default: sites named by the words above.

    Both kinds of site get the same host endings and paths, so that only names tell them apart.
    """
    sites = [(name, "block") for name in UNWANTED_SITES] + [(name, "allow") for name in WANTED_SITES]
    forms = F.array(*[F.lit(form) for form in (
        "http://%s.com/en/12", "https://www.%s.net/fr/3456.html", "http://blog.%s.org/de/789/", "https://m.the-%s.example.com/es/1")])
    return (
        spark.createDataFrame(sites, "name string, verdict string")
        .select("name", "verdict", F.explode(forms).alias("form"))
        .select(F.replace("form", F.lit("%s"), F.col("name")).alias("url"), "verdict")
    )


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of an address; both empty when it has no ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, part), F.lit("")) for part in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.name).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def address_features(addresses: pa.Array) -> Rows:
    """All runs of three to five characters (bytes) of host and path."""
    data, offsets = text_buffer(addresses)
    owner = np.repeat(np.arange(len(addresses)), np.diff(offsets))
    owners, codes = [], []
    for size in GRAMS:
        at = np.flatnonzero(owner[size - 1 :] == owner[: len(owner) - size + 1]) if len(owner) >= size else np.zeros(0, int)
        owners.append(owner[at])
        codes.append(span_codes(data.astype(np.uint64) + np.uint64(1), at, at + size))
    return hashed_rows(np.concatenate(owners), np.concatenate(codes), len(addresses))


def judge_addresses(
    pages: DataFrame, labelled: DataFrame, key: str = "page_id", url: str = "url",
    rules: tuple[Rule, ...] = RULES, settings: Training = Training(),
) -> DataFrame:
    """Give every page a verdict, ``allow`` or ``block``.

    The longest rule that fits an address decides. Addresses that no rule fits
    are scored by a logistic regression that learns from ``labelled``, a small
    table of ``url`` and ``verdict``; rows of it with a null are skipped, and
    at most ``settings.max_rows`` are used. Returns the key column, ``host``,
    ``path``, ``rule`` (its host and path, else null), ``verdict`` and
    ``score`` (the model's probability of ``allow``). A null address, or one
    without ``://``, has an empty host and path and is judged by the model.
    Other columns of the input are ignored.
    """
    examples = labelled.select(F.col("url"), (F.col("verdict") == "allow").cast("int").alias("label")).dropna()
    examples = sample_labels(examples.dropDuplicates(["url"]), "url", settings)
    weights = train(examples.select("url", F.concat(*host_and_path(F.col("url"))), "label"), address_features, settings)
    host, path = host_and_path(pages[url])
    parts = pages.select(pages[key].alias("its key"), host.alias("host"), path.alias("path"))
    scored = score_texts(parts, [F.col(c) for c in parts.columns], F.concat("host", "path"), address_features, weights)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("score") >= ALLOWED_SCORE, "allow").otherwise("block")
    return scored.select(F.col("its key").alias(key), "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, learned).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the address of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_addresses(pages, example_addresses(spark))
