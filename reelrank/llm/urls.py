"""URL filter: explicit host and path rules first, gradient-boosted trees for the rest.

The trees learn from URLs that a rule already decides, by lexical features alone: lengths,
depth, shares of digits, character entropy, parameter counts and how often URLs with the
same host suffix are blocked. Everything runs as DataFrame and SQL expressions and as
Spark's own tree learner; a rule never loses to the trees.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import drawn
from reelrank.sources.storage import stored

ALLOW, BLOCK = "allow", "block"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """From behind the first '://' to the next '/', '?', '#' or the end, A-Z lower-cased; '' if none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; '' if the URL has no '://'."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The name of the longest fitting rule, else null. ``rules`` is a short list."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, rule.name).otherwise(found)
    return found


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def entropy(text: Column) -> Column:
    """Bits per character of the text's own character frequencies; 0 for an empty text."""
    size = F.length(text).cast("double")
    counts = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.when(size > 0, F.aggregate(counts, F.lit(0.0), lambda total, p: total - F.when(
        p > 0, p * F.log2(p)).otherwise(0.0))).otherwise(0.0)


def lexical_features() -> dict[str, Column]:
    """Features of the columns ``url`` (no null), ``host`` and ``path``."""
    url, host, path = F.col("url"), F.col("host"), F.col("path")
    digits = F.length(F.regexp_replace(url, "[^0-9]", ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "labels": F.size(F.split(host, r"\.")).cast("double"),
        "depth": F.size(F.filter(F.split(path, "/"), lambda p: p != "")).cast("double"),
        "digits": _share(digits, F.length(url)),
        "host_digits": _share(F.length(F.regexp_replace(host, "[^0-9]", "")), F.length(host)),
        "hyphens": (F.length(host) - F.length(F.replace(host, F.lit("-"), F.lit("")))).cast("double"),
        "host_entropy": entropy(host),
        "entropy": entropy(url),
        "parameters": F.when(query == "", 0.0).otherwise(F.size(F.split(query, "&")).cast("double")),
    }


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url",
               training_urls: int = 20_000, trees: int = 10, depth: int = 4) -> DataFrame:
    """Judge every URL of ``pages``.

    Returns one row per row of ``pages``: the id, ``host``, ``path``, ``rule`` (name of the
    longest fitting rule or null), ``verdict`` (the rule's, else the trees') and
    ``block_score`` (the trees' probability of block). The trees learn from about
    ``training_urls`` URLs that a rule decides, chosen by a hash of the URL. If the rules
    decide none, or all the same way, that verdict, or allow, stands for the rest. A null URL
    has empty host and path and counts as empty text. Other columns are ignored.
    """
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in (rule.name, rule.verdict)]) if rules else None
    rows = pages.select(pages[id_column].alias("id"), F.coalesce(pages[url_column], F.lit("")).alias("url"),
                        host_of(pages[url_column]).alias("host"), path_of(pages[url_column]).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("given", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))
    suffix = F.element_at(F.split("host", r"\."), -1)
    suffixes = stored(rows.groupBy(suffix.alias("suffix")).agg(
        F.count(F.when(F.col("given") == BLOCK, 1)).alias("blocked"), F.count("given").alias("decided")),
        "url-suffixes")
    totals = suffixes.agg(F.sum("blocked"), F.sum("decided")).first()
    blocked, decided = totals[0] or 0, totals[1] or 0
    answer = rows.select("*", suffix.alias("suffix"))
    if blocked in (0, decided):
        other = F.lit(BLOCK if blocked else ALLOW)
        return answer.select(F.col("id").alias(id_column), "host", "path", "rule",
                             F.coalesce("given", other).alias("verdict"),
                             F.lit(1.0 if blocked else 0.0).alias("block_score"))
    # Every suffix starts from the overall share, weighted like ten decided URLs.
    rate = (F.col("blocked") + 10.0 * blocked / decided) / (F.col("decided") + 10.0)
    answer = answer.join(suffixes.select("suffix", rate.alias("suffix_blocked")), "suffix")
    features = lexical_features()
    answer = answer.withColumns(features)
    assembler = VectorAssembler(inputCols=[*features, "suffix_blocked"], outputCol="features")
    sample = answer.filter(F.col("given").isNotNull() & drawn(F.xxhash64("url"), training_urls / decided))
    training = stored(sample.select((F.col("given") == BLOCK).cast("double").alias("label"), *features,
                                    "suffix_blocked"), "url-training")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(assembler.transform(training))
    model.setPredictionCol("predicted").setProbabilityCol("chances").setRawPredictionCol("raw")
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(assembler.transform(answer))
    score = vector_to_array("chances")[1]
    return scored.select(F.col("id").alias(id_column), "host", "path", "rule",
                         F.coalesce("given", F.when(score >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
                         score.alias("block_score"))
