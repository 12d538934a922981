"""URL filtering: explicit rules first, then naive Bayes on words segmented from the host and path.

Names such as `freecasinobonus` are segmented by a unigram model trained on the crawl text,
optionally supplemented by a ranked lexicon. Word counts and class counts are Spark aggregates over
all rows. Both are kept unpruned as DataFrames and looked up through joins.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    left,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    tanh,
    translate,
    udf,
    url_decode,
    when,
    zeroifnull,
)

from kerbline.llm.frames import boxed, let, unnest_row
from kerbline.operators.skew import salted_join
from kerbline.session import (
    observe_metrics,
    ensure_min_parallelism,
    materialize_as_table,
)

# Keywords for gambling, adult, drug-spam, advertising and malware sites, one topic per line.
SEED_WORDS = """
    casino casinos poker bets betting gambling jackpot roulette
    adult porn porno xxx escort escorts
    pills viagra cialis
    spam ads adserver popunder
    warez keygen phishing malware
""".split()

_LETTERS = r"\p{L}+"
# Prefix length of the word join key. Keeps the lookups for a letter run linear in its length.
_KEY_LETTERS = 24
_NARROW_ROW_BYTES = 100
_SEED_FREQUENCY = 1e-4
_UNKNOWN_LETTER_COST = math.log(10)
# Zipf's law: a lexicon word gets this frequency divided by its rank, and its plural a fraction of
# that. Ranks are offset because a tokenizer's top words rank highly as suffixes of other words.
_TOP_WORD_FREQUENCY = 0.1
_FIRST_RANK = 500
_PLURAL_SHARE = 0.1
# Minimum distinct seed words and seed word ratio for a page to match a blocked topic.
_MIN_TOPIC_SEEDS = 3
_MIN_TOPIC_RATIO = 0.02


class Rule(NamedTuple):
    """A `verdict` for a host and its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Segmenter:
    """A unigram word segmenter. The `cost` of each `word` is its negative log-probability.

    An unknown word costs `unknown_cost` for its first letter, plus a penalty per additional letter.
    """

    costs: DataFrame
    unknown_cost: float

    def words(self, texts: DataFrame) -> DataFrame:
        """Segment each distinct host or path into rows of `text`, `word` and position (`place`)."""
        decoded = url_decode(regexp_replace("text", r"%(?!\p{XDigit}{2})", " "))
        runs = regexp_extract_all(lower(decoded), lit(_LETTERS), 0)
        texts = texts.select("text").dropna().distinct()
        text_runs = materialize_as_table(
            texts.select("text", posexplode(runs).alias("run_no", "run"))
        )
        segmented = self._split(text_runs.select("run").distinct())
        return (
            _join_on_text(text_runs, segmented, "run")
            .select("text", "run_no", posexplode("words").alias("word_no", "word"))
            .select("text", "word", struct("run_no", "word_no").alias("place"))
        )

    def _split(self, runs: DataFrame) -> DataFrame:
        """Segment each letter `run` into `words` using the costs of its substrings."""
        unknown_cost = self.unknown_cost

        @udf("array<string>", useArrow=True)
        def segment_run(run, known_words):
            return _viterbi_segment(
                run, {row.word: row.cost for row in known_words or ()}, unknown_cost
            )

        # Substrings reference their run by ID because runs can be arbitrarily long.
        runs = materialize_as_table(
            runs.withColumn("run_id", monotonically_increasing_id())
        )
        windows = (
            f"array_distinct(regexp_extract_all(run, '(?=(.{{1,{_KEY_LETTERS}}}))'))"
        )
        prefixes = "window -> transform(sequence(1, length(window)), size -> left(window, size))"
        keys = (
            f"explode(array_distinct(flatten(transform({windows}, {prefixes})))) AS key"
        )
        substrings = runs.selectExpr("run_id", keys)
        costs = self.costs.withColumn("key", left("word", lit(_KEY_LETTERS)))
        matched_costs = _join_on_text(costs, substrings.select("key").distinct(), "key")
        run_costs = (
            _join_on_text(substrings, matched_costs, "key", measured="word")
            .groupBy("run_id")
            .agg(collect_list(struct("word", "cost")).alias("known"))
        )
        runs_with_costs = runs.join(run_costs, "run_id", "left")
        return runs_with_costs.select("run", segment_run("run", "known").alias("words"))


@dataclass(frozen=True)
class _PrecomputedSegmenter(Segmenter):
    """A segmenter that returns precomputed words. `found` must cover every requested text."""

    found: DataFrame

    def words(self, texts: DataFrame) -> DataFrame:
        return self.found


@dataclass(frozen=True)
class UrlModel:
    """Multinomial naive Bayes: the prior log-odds of blocking and a `log_ratio` per `word`."""

    segmenter: Segmenter
    prior: float
    log_ratios: DataFrame

    def evidence(self, texts: DataFrame) -> DataFrame:
        """Sum the log-likelihood ratios for each distinct `text` that has an in-vocabulary word.

        Ratios are summed in word order so that rounding does not depend on partitioning.
        """
        ordered_words = sort_array(collect_list(struct("place", "log_ratio")))
        total = aggregate(
            ordered_words, lit(0.0), lambda acc, word: acc + word["log_ratio"]
        )
        scored_words = _join_on_text(
            self.segmenter.words(texts), self.log_ratios, "word"
        )
        return scored_words.groupBy("text").agg(total.alias("evidence"))


def host_and_path(url: Column) -> list[Column]:
    """Extract `host` (ASCII-lowercased) and `path`; both empty if `url` is null or lacks `://`."""
    url = coalesce(url, lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return [translate(host, upper, upper.lower()).alias("host"), path.alias("path")]


def extract_page_text(html: Column) -> Column:
    """Strip tags and entities, plus dotted names so that host names are not learned as words."""
    return regexp_replace(html, r"<[^<>]*+>|&\w++;|(?<![\w-])[\w-]++\.\w[\w.-]*+", " ")


def ranked_words(tokenizer_file: str | Path) -> list[str]:
    """Load the whole words of a BPE tokenizer with an end-of-word suffix, most frequent first."""
    model = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))["model"]
    suffix = model["end_of_word_suffix"]
    tokens = sorted(model["vocab"], key=model["vocab"].get)
    words = (token.removesuffix(suffix) for token in tokens if token.endswith(suffix))
    return [
        word for word in words if len(word) > 1 and word.isascii() and word.isalpha()
    ]


def train_segmenter(
    texts: DataFrame,
    seed_words: Sequence[str] = SEED_WORDS,
    lexicon: Sequence[str] = (),
) -> Segmenter:
    """Train a unigram segmenter from the word counts of the `text` column.

    Seed words, `lexicon` words (most frequent first) and lexicon plurals get a minimum frequency
    even if they never occur. This prevents a word missing from the crawl, such as `threads`, from
    being split in a way that produces a seed word.
    """
    words = regexp_extract_all(lower("text"), lit(_LETTERS), 0)
    counts = materialize_as_table(
        texts.select(explode(words).alias("word")).groupBy("word").count()
    )
    total = max(counts.agg(F.sum("count")).first()[0] or 0, 1 / _SEED_FREQUENCY)
    lexicon_freqs = {
        word: _TOP_WORD_FREQUENCY / rank
        for rank, word in enumerate(lexicon, _FIRST_RANK)
    }
    plural_freqs = {
        f"{word}s": freq * _PLURAL_SHARE for word, freq in lexicon_freqs.items()
    }
    min_freqs = (
        plural_freqs | dict.fromkeys(seed_words, _SEED_FREQUENCY) | lexicon_freqs
    )
    columns = [
        pa.array(list(min_freqs), pa.string()),
        pa.array(list(min_freqs.values()), pa.float64()),
    ]
    min_freqs_df = texts.sparkSession.createDataFrame(
        pa.table(columns, ["word", "share"])
    )
    freqs = counts.select("word", (col("count") / total).alias("share")).union(
        min_freqs_df
    )
    costs = freqs.groupBy("word").agg(expr("-ln(max(share)) AS cost"))
    return Segmenter(materialize_as_table(costs), math.log(total))


def classify_crawl(
    pages: DataFrame,
    rules: Sequence[Rule],
    seed_words: Sequence[str] = SEED_WORDS,
    lexicon: Sequence[str] = (),
) -> DataFrame:
    """Run `classify_urls` on pages with `url` and `html`, using models trained on those pages.

    A host is labelled as blocked if its name contains a seed word or most of its pages match the
    seed topics, so the model also learns names that contain no seed word. Null pages contribute no
    words, and duplicate pages are counted each time. Each distinct letter run is segmented once.
    The `html` column is dropped from the result.
    """
    page_texts = ensure_min_parallelism(pages.select("html")).select(
        extract_page_text(col("html")).alias("text")
    )
    trained = train_segmenter(page_texts, seed_words, lexicon)
    crawl = materialize_as_table(
        pages.select("url", _is_on_topic(col("html"), seed_words).alias("on_topic"))
    )
    texts = crawl.select(host_and_path(col("url")))
    texts = texts.selectExpr("explode(array(host, host || path)) AS text")
    segmenter = _PrecomputedSegmenter(
        trained.costs, trained.unknown_cost, materialize_as_table(trained.words(texts))
    )

    hosts = crawl.select("url", "on_topic", host_and_path(col("url"))[0].alias("text"))
    on_topic = (
        hosts.groupBy("text")
        .agg(expr("avg(int(on_topic)) AS share"))
        .filter("share > 0.5")
    )
    blocked_hosts = _filter_by_seed_words(segmenter.found, seed_words).union(
        on_topic.select("text")
    )
    model = train(_label_urls(hosts, blocked_hosts), segmenter, seed_words)
    return classify_urls(pages.drop("html"), rules, model)


def label_by_seed_words(
    urls: DataFrame, segmenter: Segmenter, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Label a `url` as `blocked` if its host has a seed word (weak labels, absent a blocklist)."""
    hosts = urls.select("url", host_and_path(col("url"))[0].alias("text"))
    return _label_urls(hosts, _filter_by_seed_words(segmenter.words(hosts), seed_words))


def train(
    labelled_urls: DataFrame,
    segmenter: Segmenter,
    seed_words: Sequence[str] = SEED_WORDS,
) -> UrlModel:
    """Train naive Bayes on every word of all rows with `url` and `blocked`.

    Host name and path words are deduplicated per host so that large sites do not dominate.
    Rows with a null label or no host are excluded.
    """
    url_parts = labelled_urls.select(*host_and_path(col("url")), "blocked")
    url_parts = materialize_as_table(url_parts).filter(
        "blocked IS NOT NULL AND host != ''"
    )
    url_parts = url_parts.withColumn("text", concat("host", "path"))
    word_counts = (
        url_parts.distinct()
        .join(segmenter.words(url_parts), "text")
        .select("host", "blocked", "word")
        .distinct()
        .groupBy("word")
        .agg(
            expr("count_if(blocked) AS blocked"), expr("count_if(!blocked) AS allowed")
        )
    )
    host_counts = dict(
        url_parts.groupBy("blocked").agg(count_distinct("host")).collect()
    )
    prior = math.log((host_counts.get(True, 0) + 1) / (host_counts.get(False, 0) + 2))
    return UrlModel(segmenter, prior, _log_ratios(word_counts, seed_words))


def classify_urls(urls: DataFrame, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule`, the model's `block_score` and a `verdict`.

    A matching rule sets the verdict; otherwise a score of at least 0.5 gives `block`. Ties in rule
    length are broken by the longer host, then by list order. A null or malformed `url` gets an
    empty host and path and is classified by the prior. Rows are classified independently, so
    duplicates are preserved. Output columns overwrite input columns of the same name. Empty input
    returns no rows, and long URLs are segmented in linear time without truncation.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed = boxed(urls, *host_and_path(col("url"))).withColumn(
        "text", concat(host, path)
    )
    score = (1 + tanh((model.prior + zeroifnull("evidence")) / 2)) / 2
    scored = _join_on_text(parsed, model.evidence(parsed), "text", "left").withColumn(
        "score", score
    )
    model_verdict = when(col("score") >= 0.5, "block").otherwise("allow")
    results = {"rule": best_match[0], "block_score": col("score")}
    return unnest_row(
        scored,
        host=host,
        path=path,
        **results,
        verdict=coalesce(best_match[1], model_verdict),
    )


def _filter_by_seed_words(words: DataFrame, seed_words: Sequence[str]) -> DataFrame:
    return words.filter(col("word").isin(list(seed_words))).select("text")


def _label_urls(hosts: DataFrame, blocked_hosts: DataFrame) -> DataFrame:
    labels = blocked_hosts.selectExpr("text", "true AS blocked").distinct()
    labelled = _join_on_text(hosts, labels, "text", "left")
    return labelled.selectExpr("url", "blocked IS NOT NULL AS blocked")


def _is_on_topic(html: Column, seed_words: Sequence[str]) -> Column:
    """Check a page against the seed word thresholds. A prefilter avoids tokenizing most pages."""
    seeds = sorted(set(seed_words))

    def passes_prefilter(page: Column) -> Column:
        return (
            sum((page.contains(seed).cast("int") for seed in seeds), lit(0))
            >= _MIN_TOPIC_SEEDS
        )

    def meets_thresholds(words: Column) -> Column:
        matches = F.filter(words, lambda word: word.isin(seeds))
        has_enough_seeds = size(array_distinct(matches)) >= _MIN_TOPIC_SEEDS
        return has_enough_seeds & (size(matches) >= _MIN_TOPIC_RATIO * size(words))

    words = regexp_extract_all(lower(extract_page_text(html)), lit(_LETTERS), 0)
    return when(
        let(lower(html), passes_prefilter), let(words, meets_thresholds)
    ).otherwise(False)


def _join_on_text(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    measured: str | None = None,
) -> DataFrame:
    """Broadcast `lookup` if small, sized by its `measured` or `key` column; else salt hot keys."""
    text_bytes = f"nvl(sum(octet_length({measured or key})), 0)"
    lookup, observation = observe_metrics(
        lookup, size=f"count(*) + {text_bytes} div {_NARROW_ROW_BYTES}"
    )
    return salted_join(
        df, materialize_as_table(lookup), [key], how, observation.get["size"]
    )


def _viterbi_segment(
    text: str, costs: dict[str, float], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation. Each step starts or extends the best unknown word."""
    lengths = {len(word) for word in costs}
    best = [(0.0, 0)]
    unknown = (math.inf, 0)
    for end in range(1, len(text) + 1):
        extended = unknown[0] + _UNKNOWN_LETTER_COST, unknown[1]
        unknown = min(extended, (best[-1][0] + unknown_cost, end - 1))
        words = (
            (end - length, text[end - length : end])
            for length in lengths
            if length <= end
        )
        known = [
            (best[start][0] + costs[word], start)
            for start, word in words
            if word in costs
        ]
        best.append(min([unknown, *known]))
    words, end = [], len(text)
    while end:
        words.append(text[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _build_seed_table(df: DataFrame, seed_words: Sequence[str]) -> DataFrame:
    seeds = lit(sorted(set(seed_words))).cast("array<string>")
    return df.sparkSession.range(1, numPartitions=1).select(
        explode(seeds).alias("word")
    )


def _log_ratios(
    counts: DataFrame, seed_words: Sequence[str], smoothing: float = 0.01
) -> DataFrame:
    """Compute each word's log-likelihood ratio from its counts in blocked and allowed hosts.

    Blocked hosts are rare, so that class gets one pseudocount per seed word, plus the same total
    spread over the allowed distribution. Unseen seed words then still block, and harmless words
    are nearly neutral.
    """
    seeds = _build_seed_table(counts, seed_words).withColumn("seed", lit(1))
    vocab = materialize_as_table(counts.join(seeds, "word", "full").fillna(0))
    totals = (zeroifnull(F.sum(name)) for name in ("blocked", "allowed", "seed"))
    vocab_size, blocked_total, allowed_total, seed_count = vocab.agg(
        count("*"), *totals
    ).first()
    background_weight = max(len(seed_words), 1)
    allowed_prob = (col("allowed") + smoothing) / (
        allowed_total + smoothing * vocab_size
    )
    pseudocount = col("seed") + background_weight * allowed_prob
    blocked_prob = (col("blocked") + pseudocount) / (
        blocked_total + seed_count + background_weight
    )
    return vocab.select("word", log(blocked_prob / allowed_prob).alias("log_ratio"))
