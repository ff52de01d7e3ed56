"""URL filtering with allow/block rules, falling back to a classifier on the words in the URL."""

import math
from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from penprint.functions.arrays import literal_array
from penprint.functions.numeric import logistic, stable_sum, total
from penprint.llm.hot_keys import skew_aware_join
from penprint.llm.rows import lower_ascii, unnest_rows, nest_rows
from penprint.llm.segmentation import letter_runs, segment_names
from penprint.sources.store import Table, write_table
from penprint.sources.workspace import materialize, scratch_tables

# Words that indicate gambling, drug, adult and piracy spam URLs.
BLOCK_WORDS = (
    "bets",
    "betting",
    "casino",
    "cialis",
    "escort",
    "gambling",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "roulette",
    "viagra",
    "warez",
    "xxx",
)
# For word segmentation, each block word gets at least this fraction of the lexicon's total count.
_BLOCK_WORD_SHARE = 1e-5
# Total pseudocount added to each class, distributed by word frequency across both classes.
_SMOOTHING = 10.0
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_URL_KEY = ["host", "path"]


def tokenize_urls(
    pages: DataFrame, lexicon: DataFrame, extra_words: Collection[str] = BLOCK_WORDS
) -> DataFrame:
    """Return a materialized table of distinct (host, path) with the page count `n` and `words`.

    Hosts and paths are segmented into words using `lexicon` (word, n) extended with `extra_words`.
    """
    url_counts = (
        _with_host_and_path(pages).groupBy(*_URL_KEY).agg(count("*").alias("n"))
    )
    with scratch_tables(pages.sparkSession, "addresses") as materializer:
        urls = materializer(
            url_counts.withColumn("address", monotonically_increasing_id())
        )
        name_array = letter_runs(concat_ws("/", *_URL_KEY))
        names = urls.select("address", posexplode(name_array).alias("position", "name"))
        name_counts = materializer(names.groupBy("name").agg(count("*").alias("n")))
        segmentations = segment_names(
            name_counts, _seed_lexicon(materializer(lexicon), extra_words)
        )
        segmented = skew_aware_join(
            names,
            materializer(segmentations.join(name_counts, "name")),
            ["name"],
            "inner",
        )
        ordered_words = expr(
            "flatten(sort_array(collect_list(struct(position, words))).words) words"
        )
        tokenized = urls.join(
            segmented.groupBy("address").agg(ordered_words), "address", "left"
        )
        return materialize(tokenized.withColumn("words", coalesce("words", array())))


@dataclass(frozen=True)
class UrlModel:
    """Multinomial naive Bayes with materialized `weights` (word, n, weight) and `prior` spam log-odds.

    Its methods take the output of `tokenize_urls`.
    """

    weights: DataFrame
    prior: float

    @classmethod
    def fit(
        cls, urls: DataFrame, labels: DataFrame, ignored_words: Collection[str] = ()
    ) -> Self:
        """Train on `urls` using the is_spam `labels`, joined on host or on host and path.

        Null labels are ignored, and conflicting labels resolve to spam. Pass any words used to
        derive the labels as `ignored_words` to prevent label leakage.
        """
        join_keys = [name for name in _URL_KEY if name in labels.columns]
        resolved_labels = labels.groupBy(join_keys).agg(
            bool_or("is_spam").alias("is_spam")
        )
        examples = materialize(
            urls.join(resolved_labels, join_keys).select("is_spam", "words").dropna()
        )
        tokens = examples.select("is_spam", explode("words").alias("word"))
        class_counts = [
            expr("count_if(is_spam) AS spam"),
            expr("count_if(NOT is_spam) AS other"),
        ]
        counts = (
            tokens.filter(~col("word").isin(*ignored_words))
            .groupBy("word")
            .agg(*class_counts)
        )
        counts = materialize(counts.withColumn("n", col("spam") + col("other")))
        n_urls = examples.agg(*class_counts).first()
        n_words = counts.agg(
            total("spam").alias("spam"), total("other").alias("other")
        ).first()

        pseudocount = _SMOOTHING * col("n") / max(sum(n_words), 1)
        spam_likelihood, other_likelihood = (
            (col(name) + pseudocount) / (n_words[name] + _SMOOTHING)
            for name in ("spam", "other")
        )
        weights = counts.select(
            "word", "n", log(spam_likelihood / other_likelihood).alias("weight")
        )
        return cls(weights, math.log((n_urls.spam + 1) / (n_urls.other + 1)))

    @classmethod
    def bootstrap(
        cls, urls: DataFrame, block_words: Collection[str] = BLOCK_WORDS
    ) -> Self:
        """Train on weak labels derived from `block_words`, which are excluded from the features."""
        is_spam = arrays_overlap("words", literal_array(block_words, "string"))
        return cls.fit(
            urls, urls.select(*_URL_KEY, is_spam.alias("is_spam")), block_words
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        table = Table(spark, path)
        return cls(table.read(), **table.properties())

    def save(self, path: str) -> None:
        """Save the model for scoring later crawls."""
        write_table(self.weights, path, {"prior": self.prior})

    def score(self, urls: DataFrame) -> DataFrame:
        """Add a `score` column with each URL's spam probability. Unknown words are ignored."""
        tokens = urls.select("address", explode_outer("words").alias("word"))
        weights_by_url = skew_aware_join(
            tokens, self.weights, ["word"], "left"
        ).groupBy("address")
        scores = weights_by_url.agg(
            logistic(self.prior + stable_sum(col("weight"))).alias("score")
        )
        return urls.join(scores, "address")


def label_by_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return labels (host, path, is_spam) for the URLs that match a rule. See `filter_urls`."""
    matched = urls.join(_match_best_rules(urls, rules), "address")
    return matched.select(*_URL_KEY, (col("verdict") == "block").alias("is_spam"))


def evaluate_on_held_out_hosts(
    urls: DataFrame, labels: DataFrame, n_folds: int = 5
) -> DataFrame:
    """Return one row with the precision and recall on a fold of hosts held out from training."""
    is_held_out = pmod(xxhash64("host"), n_folds) == 0
    scored = UrlModel.fit(urls, labels.filter(~is_held_out)).score(
        urls.filter(is_held_out)
    )
    with_labels = scored.join(
        labels, [name for name in _URL_KEY if name in labels.columns]
    )
    return with_labels.dropna(subset="is_spam").selectExpr(
        "count(*) AS n_addresses",
        "try_divide(count_if(is_spam AND score > 0.5), count_if(score > 0.5)) AS precision",
        "try_divide(count_if(is_spam AND score > 0.5), count_if(is_spam)) AS recall",
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    lexicon: DataFrame,
    model: UrlModel | None = None,
) -> DataFrame:
    """Add host, path, rule, verdict, words and score columns based on each row's `url`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased; the path
    continues up to `?` or `#`. A rule (host, path, verdict) matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest matching rule sets the verdict, `allow` or
    `block`, with `block` taking precedence on ties.

    If no rule matches, `model` classifies the `words` segmented from the host and path using
    `lexicon` (word, n). `score` is the spam probability, and scores above 0.5 are blocked. If no
    model is given, one is bootstrapped from `pages`.

    A null URL or one without `://` gets an empty host and path, no words, and the prior score.
    URLs are never truncated. Duplicate rows are preserved, and empty input returns no rows.
    Other columns pass through unless an output column replaces them. Drop large columns first,
    since the rows are shuffled once.
    """
    urls = tokenize_urls(pages, lexicon)
    scored = (model or UrlModel.bootstrap(urls)).score(urls)
    with_rules = scored.join(_match_best_rules(urls, rules), "address", "left")
    model_verdict = when(col("score") > 0.5, "block").otherwise("allow")
    url_verdicts = materialize(
        with_rules.withColumn("verdict", coalesce("verdict", model_verdict))
    )
    page_verdicts = skew_aware_join(
        _with_host_and_path(pages), url_verdicts, _URL_KEY, "inner"
    )
    return unnest_rows(page_verdicts, *_URL_KEY, "rule", "verdict", "words", "score")


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(nvl("url", lit("")), _URL_PATTERN, group) for group in (1, 2)
    )
    return nest_rows(pages, lower_ascii(host).alias("host"), path.alias("path"))


def _seed_lexicon(lexicon: DataFrame, block_words: Collection[str]) -> DataFrame:
    seed_count = lexicon.agg(ceil(total("n") * _BLOCK_WORD_SHARE + 1).alias("n"))
    seed_words = seed_count.select(
        explode(literal_array(block_words, "string")).alias("word"), "n"
    )
    return lexicon.select("word", "n").union(seed_words)


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best (address, rule, verdict) per URL. Uses equi-joins to scale to many rules."""
    rules = rules.dropna(subset=["host", "verdict"]).select(
        lower_ascii("host").alias("domain"),
        coalesce("path", lit("")).alias("start"),
        "verdict",
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = (
        f"transform(sequence(1, {max_depth}), k -> substring_index(host, '.', -k))"
    )
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("start")).alias("lengths")
    )
    url_domains = urls.selectExpr(
        "address", "path", f"explode(array_distinct({domains})) domain"
    )
    candidates = url_domains.join(prefix_lengths.hint("rebalance"), "domain")
    path_prefixes = candidates.selectExpr(
        "address", "domain", "explode(transform(lengths, k -> left(path, k))) AS start"
    )
    rule = concat("domain", "start")
    best_rule = F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias("best")
    matches_by_url = path_prefixes.join(rules, ["domain", "start"]).groupBy("address")
    return matches_by_url.agg(best_rule).select("address", "best.rule", "best.verdict")
