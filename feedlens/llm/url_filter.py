"""Allow or block URLs: by a rule where one fits, and else by how much they resemble ruled ones.

Two character Markov models are learned, one from the URLs that the rules allow and one from those
that they block. Each mixes all context lengths by Witten-Bell smoothing. A URL's score is the
difference of its log-likelihoods per character, and held-out ruled URLs turn that score into a
probability. Every step is a built-in expression.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.evaluation import evaluate_once
from feedlens.functions.text import ascii_lower
from feedlens.operators.lookups import Lookup
from feedlens.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# The models read digits as 0 and all but printable ASCII as ~. That leaves 59 symbols, and the
# space that marks both ends of a URL.
_SYMBOLS = 60
# Log-ratios are summed as whole millionths, so that a score does not depend on the order of rows.
_FIXED_POINT_SCALE = 1_000_000
# One in so many ruled URLs is held out of the models and calibrates them.
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for a ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule as results show it, such as ``example.net/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule applies to a lower-cased host and a path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and the ``rule`` and ``verdict`` if a rule fits.

    The longest rule wins, and of equally long ones the first.
    """
    url = F.coalesce("url", F.lit(""))
    fitting = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    winner = F.coalesce(*fitting, F.lit(None).cast("array<string>"))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    located = rows.withColumns({"host": ascii_lower(host), "path": path})
    return located.withColumns({"rule": winner[0], "verdict": winner[1]})


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """A row for each symbol of each URL, with the ``order`` before it, as ``gram``."""
    printable = F.regexp_replace(ascii_lower(F.col("url")), "[^!-~]", "~")
    padded = F.concat(
        F.lit(" " * order), F.regexp_replace(printable, "[0-9]", "0"), F.lit(" ")
    )
    # Bytes are cut in constant time, while a string is counted through from its start.
    symbols = urls.withColumn("symbols", evaluate_once(padded.cast("binary")))
    starts = F.explode(F.sequence(F.lit(1), F.length("symbols") - order))
    gram = F.substring("symbols", F.col("start"), order + 1).cast("string")
    return symbols.withColumn("start", starts).select(*urls.columns, gram.alias("gram"))


def _compute_interpolation_terms(gram_counts: DataFrame, order: int) -> DataFrame:
    """For each ``ending`` of a gram, how both models mix its count with the shorter context's odds.

    A window holds the symbols after one context, of which there are at most 60.
    """
    endings = F.explode(
        F.array(*[F.right("gram", F.lit(size + 1)) for size in range(order + 1)])
    )
    counts = gram_counts.withColumn("ending", endings).groupBy("ending")
    counts = counts.agg(*[F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)])
    context = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def step(verdict: str) -> Column:
        followers = F.count_if(F.col(verdict) > 0).over(context)
        mass = F.sum(verdict).over(context) + followers
        return F.struct(
            F.coalesce(F.try_divide(verdict, mass), F.lit(0.0)).alias("seen"),
            F.coalesce(F.try_divide(followers, mass), F.lit(1.0)).alias("escape"),
        ).alias(verdict)

    return counts.select("ending", step(ALLOW), step(BLOCK))


def compute_ngram_log_ratios(urls: DataFrame, order: int) -> DataFrame:
    """The ``log_ratio`` of allowed to blocked, in millionths, of each ``gram`` of ``urls``.

    The models learn from the rows whose column ``teaches`` holds a verdict.
    """
    taught = [
        F.count_if(F.col("teaches") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    counts = materialize(
        _explode_ngrams(urls, order).groupBy("gram").agg(*taught), "gram-counts"
    )
    steps = Lookup(
        _compute_interpolation_terms(counts, order), ["ending"], "context-steps"
    )
    sizes = F.explode(F.sequence(F.lit(1), F.lit(order + 1))).alias("size")
    endings = counts.select("gram", sizes).withColumn("ending", F.right("gram", "size"))
    shortest_first = F.sort_array(F.collect_list(F.struct("size", ALLOW, BLOCK)))
    chains = (
        steps.join(endings, ["gram"]).groupBy("gram").agg(shortest_first.alias("steps"))
    )

    def probability(verdict: str) -> Column:
        return F.aggregate(
            F.col("steps")[verdict],
            F.lit(1 / _SYMBOLS),
            lambda shorter, step: step["seen"] + step["escape"] * shorter,
        )

    log_ratio = F.round(
        F.log(probability(ALLOW) / probability(BLOCK)) * _FIXED_POINT_SCALE
    )
    return chains.select("gram", log_ratio.cast("bigint").alias("log_ratio"))


def _block_probability(held_out: DataFrame) -> Column:
    """The odds of a block at a ``score``, from one normal curve per verdict with a shared variance.

    Without held-out URLs of both verdicts the score itself is taken as the log-odds.
    """
    moments = held_out.groupBy("verdict").agg(
        F.count("*"), F.avg("score"), F.var_pop("score")
    )
    by_verdict = {verdict: figures for verdict, *figures in moments.collect()}
    log_odds = -F.col("score")
    if len(by_verdict) == 2:
        n_allow, mean_allow, var_allow = by_verdict[ALLOW]
        n_block, mean_block, var_block = by_verdict[BLOCK]
        variance = (n_allow * var_allow + n_block * var_block) / (n_allow + n_block)
        slope = (mean_block - mean_allow) / max(variance, _MIN_VARIANCE)
        midpoint = (mean_block + mean_allow) / 2
        log_odds = slope * (F.col("score") - midpoint) + math.log(n_block / n_allow)
    return 1 / (1 + F.exp(-log_odds))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], order: int = 4, block_above: float = 0.5
) -> DataFrame:
    """A ``verdict`` for the ``url`` of every page.

    A URL that no rule fits is blocked if its ``block_probability`` exceeds ``block_above``.
    ``order`` is the longest context of the models, which learn from each distinct URL once.

    Each input row gives one row, also if it is repeated or has no id: ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``score`` (higher: more like the allowed) and
    ``block_probability``. Other columns are ignored. A URL that is null or has no ``://`` has an
    empty host and path, and one of any length is read whole. If no rule fits any URL, all are
    allowed. No rows give no rows.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    urls = apply_rules(pages.select("url").distinct(), rules).select(
        "url", "verdict", F.when(~is_held_out, F.col("verdict")).alias("teaches")
    )
    urls = materialize(urls, "urls")
    ratios = Lookup(compute_ngram_log_ratios(urls, order), ["gram"], "gram-ratios")
    per_url = ratios.join(_explode_ngrams(urls, order), ["url"]).groupBy(
        "url", "verdict"
    )
    score = F.sum("log_ratio") / F.count("*") / _FIXED_POINT_SCALE
    scores = Lookup(per_url.agg(score.alias("score")), ["url"], "url-scores")
    probability = _block_probability(
        scores.rows.filter(is_held_out & F.col("verdict").isNotNull())
    )
    by_model = F.when(probability > block_above, BLOCK).otherwise(ALLOW)
    return apply_rules(scores.join(pages, ["page_id"]), rules).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", by_model).alias("verdict"),
        "score",
        probability.alias("block_probability"),
    )
