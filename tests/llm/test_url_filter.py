"""Tests for URL rules, host segmentation and the naive Bayes model. All URLs are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import product
from math import log, prod

import pytest

from kerbline.llm import queries, url_filter
from tests.builders import table
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import documents

PROSE = "free bonus win big garden news city library heads road roads the a he example com net"


@pytest.fixture(scope="module")
def segmenter(spark) -> url_filter.Segmenter:
    return url_filter.train_segmenter(documents(spark, [PROSE, PROSE, None]))


@pytest.fixture(scope="module")
def model(spark, segmenter) -> url_filter.UrlModel:
    benign_hosts = product(
        ["garden", "city", "road", "free"], ["news", "library", "heads"]
    )
    spam_hosts = product(["bonus", "win", "bonuswin"], ["casino", "poker"])
    urls = [
        (f"http://{first}{second}.com/",)
        for first, second in (*benign_hosts, *spam_hosts)
    ]
    crawl_df = table(spark, "url string", [*urls, *[urls[0]] * 50, (None,)])
    return url_filter.train(
        url_filter.label_by_seed_words(crawl_df, segmenter), segmenter
    )


def test_viterbi_finds_minimum_cost_segmentation(spark, segmenter):
    costs = dict(rows_of(segmenter.costs))

    def get_word_cost(word: str) -> float:
        return costs.get(word, segmenter.unknown_cost + log(10) * (len(word) - 1))

    def compute_min_cost(text: str) -> float:
        ends = range(1, len(text) + 1)
        return min(
            (get_word_cost(text[:end]) + compute_min_cost(text[end:]) for end in ends),
            default=0,
        )

    hosts = ("theheads", "roadsqzwin", "abigcasino")
    url = "free-casinobonus24.com/Big%20win"
    texts_df = table(spark, "text string", [(text,) for text in (*hosts, url)])
    words_by_text = {}
    for row in segmenter.words(texts_df).orderBy("place").collect():
        words_by_text.setdefault(row.text, []).append(row.word)
    for host in hosts:
        assert sum(map(get_word_cost, words_by_text[host])) == pytest.approx(
            compute_min_cost(host)
        )
    assert words_by_text[url] == "free casino bonus com big win".split()


def test_segmenter_and_classifier_keep_rarest_word_of_large_vocabulary(spark):
    common_words = [
        "".join(letters) for letters in product("acdfghijklmnpquvwx", repeat=4)
    ]
    segmenter = url_filter.train_segmenter(
        documents(spark, [" ".join(common_words)] * 2 + ["sorbets"])
    )
    urls_df = table(spark, "url string", [("http://sorbets/",), ("http://aaaabets/",)])
    labelled_df = url_filter.label_by_seed_words(urls_df, segmenter)
    assert_same_rows(
        labelled_df, [("http://sorbets/", False), ("http://aaaabets/", True)]
    )

    path_rows = [
        ("http://aaaa/" + "/".join(common_words[i::5000]), False) for i in range(5000)
    ]
    labelled_df = labelled_df.union(
        table(spark, "url string, blocked boolean", path_rows)
    )
    vocabulary = {
        word for word, _ in rows_of(url_filter.train(labelled_df, segmenter).log_ratios)
    }
    assert vocabulary == {*common_words, "sorbets", *url_filter.SEED_WORDS}


def test_segments_known_and_unknown_words_of_any_length(spark):
    known = "donaudampfschifffahrtsgesellschaft"
    unknown = "qz" * 40
    segmenter = url_filter.train_segmenter(
        documents(spark, [f"{known} {known}en news"])
    )
    words_df = segmenter.words(
        table(spark, "text string", [(f"{known}news{unknown}%",)])
    )
    assert rows_of(words_df.orderBy("place").select("word")) == [
        (known,),
        ("news",),
        (unknown,),
    ]


def test_scores_match_reference_naive_bayes(spark, segmenter):
    hosts = {"win-bonus": True, "big-win": True, "city-news": False, "big-city": False}
    labelled_urls = [
        (f"http://{host.replace('-', '')}", blocked) for host, blocked in hosts.items()
    ]
    urls_df = table(spark, "url string, blocked boolean", labelled_urls * 2)
    block_counts, allow_counts = (
        Counter(
            word for host in hosts for word in host.split("-") if hosts[host] == blocked
        )
        for blocked in (True, False)
    )

    def likelihood_ratio(word: str) -> float:
        p_allow = (allow_counts[word] + 0.01) / (
            allow_counts.total() + 0.01 * len(block_counts | allow_counts)
        )
        return (block_counts[word] + p_allow) / (block_counts.total() + 1) / p_allow

    host_odds = [3 / 4 * prod(map(likelihood_ratio, host.split("-"))) for host in hosts]
    classified_df = url_filter.classify_urls(
        urls_df, [], url_filter.train(urls_df, segmenter, seed_words=[])
    )
    expected = [
        (url, odds / (1 + odds)) for (url, _), odds in zip(labelled_urls, host_odds)
    ]
    assert_same_rows(classified_df.select("url", "block_score"), expected * 2)


def test_blocks_words_that_cooccur_with_seed_words(spark, model):
    verdicts = {
        "bigjackpot.net": "block",
        "winbonus.com": "block",
        "cityroads.com": "allow",
    }
    verdicts |= {
        "example.net/winbonuspoker": "block",
        "theheads.net": "allow",
        "qzx.io": "allow",
    }
    urls_df = table(
        spark, "url string", [(f"https://{address}",) for address in verdicts]
    )
    classified_df = url_filter.classify_urls(urls_df, [], model)
    assert_same_rows(
        classified_df.selectExpr("host || path", "verdict"), verdicts.items()
    )


def test_longest_matching_rule_takes_precedence(spark, model, either_scale):
    expected = {
        "http://A.Example.ORG/es/x?q=/#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "http://casino.org?to=http://a.org/": ("casino.org", "", None, "block"),
        "x://Ä.com/DE/\n": ("Ä.com", "/DE/\n", None, "allow"),
        "http://news.org:80/"
        + "a" * 20_000: ("news.org:80", "/" + "a" * 20_000, None, "allow"),
        "casino.org/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(url, "mine", 1) for url in expected]
    urls_df = table(spark, "url string, score string, host int", rows)
    classified_df = url_filter.classify_urls(urls_df, queries.URL_RULES, model)
    assert_same_rows(
        classified_df.select("url", "score", "host", "path", "rule", "verdict"),
        [(url, "mine", *fields) for url, fields in expected.items()],
    )


def test_classify_crawl_learns_non_seed_words_and_does_not_split_common_words(spark):
    gambling_html = "<p>Play poker and roulette for the jackpot</p>"
    spam_hosts = product(["blackjack", "slots"], ["palace", "royal", "lucky"], "12345")
    benign_hosts = product(
        ["garden", "city", "royal", "lucky"], ["news", "library", "club"], "12345"
    )
    pages = {"".join(host): gambling_html for host in spam_hosts} | {
        "slotsblackjack": None
    }
    blocked_hosts = set(pages)
    pages |= {"".join(host): PROSE for host in benign_hosts} | {
        "essays": gambling_html + f" {PROSE}" * 20
    }
    pages |= dict.fromkeys(["threads", "alphabets", "oilspills"], "")
    rows = [(f"http://{host}.com/", html, host) for host, html in pages.items()] * 2
    crawl_df = table(
        spark,
        "url string, html string, text string",
        [*rows, (None, gambling_html, "")],
    )
    lexicon = url_filter.ranked_words(queries.tokenizer_file(queries.WORD_TOKENIZER))
    classified_df = url_filter.classify_crawl(crawl_df, [], lexicon=lexicon)
    expected = [
        (host, "block" if host in blocked_hosts else "allow")
        for host in [*pages, *pages, ""]
    ]
    assert_same_rows(classified_df.select("text", "verdict"), expected)


def test_empty_crawl_returns_no_verdicts(spark):
    assert (
        url_filter.classify_crawl(
            table(spark, "url string, html string", []), []
        ).collect()
        == []
    )


def test_only_spam_hosts_are_blocked_when_no_rule_matches(spark, data_dir):
    unmatched_df = queries.page_url_verdicts(spark, data_dir).filter("rule IS NULL")
    is_spam = "host RLIKE 'casino|bets|pills|adult|spam|ads-'"
    verdicts = rows_of(unmatched_df.selectExpr(is_spam, "verdict"))
    assert set(verdicts) == {(True, "block"), (False, "allow")}
