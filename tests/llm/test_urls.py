"""Indexed rule matching agrees with checking every rule against every URL. URLs are synthetic."""

import random
import re

from rollbook.llm.queries import SITES
from rollbook.llm.urls import (
    index_rules,
    evaluate_urls,
    build_pattern_rules,
    build_site_rules,
)
from tests.llm.corpus import collect_by_id, is_efficient_native_plan
from tests.support.frames import bag, make_df, plan_of

PAGE_SCHEMA = "page_id bigint, url string"


def make_site_rules(spark, rows=SITES):
    return build_site_rules(
        make_df(spark, "host string, path string, verdict string", rows)
    )


def make_pattern_rules(spark, rows):
    return build_pattern_rules(make_df(spark, "pattern string, verdict string", rows))


def brute_force_site_verdict(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(site + path_prefix), site + path_prefix, verdict)
        for site, path_prefix, verdict in SITES
        if (host == site or host.endswith(f".{site}")) and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:], None


def test_site_rules_match_subdomains_and_prefer_longest_match(spark):
    rng = random.Random(4)
    url_part_choices = [
        ["http://", "://", "", "a://b://"],
        ["", "www.", "WWW.", "x.www.", "xwww.", "É.", "\n.", "a@"],
        "example.com Example.COM badexample.com com net a.net a.net:80 a.org".split(),
        [
            "",
            "/",
            "/en",
            "/en/",
            "/EN/",
            "/es/1",
            "/fr/\n",
            "/x.net/es/",
            "?a.com/en/",
            "#/en/",
        ],
        ["", "?q=/en/", "#top"],
    ]
    urls = [None, "", "http://a.net/es/" + "x/" * 50_000]
    urls += ["".join(map(rng.choice, url_part_choices)) for _ in range(2_000)]
    rows = [*enumerate(urls), (5, urls[5]), (None, urls[6])]
    pages_df = make_df(spark, PAGE_SCHEMA, rows).selectExpr(
        "*", "1 AS host", "2 AS rule", "3 AS token"
    )
    verdicts_df = evaluate_urls(
        pages_df, make_site_rules(spark).union(make_site_rules(spark))
    )
    assert bag(verdicts_df) == bag(
        [(page_id, *brute_force_site_verdict(url)) for page_id, url in rows]
    )
    assert is_efficient_native_plan(plan_of(verdicts_df))


def test_pattern_rules_apply_when_no_site_rule_matches(spark, nothing_fits_a_broadcast):
    blocklist = ["^casino^", "||ads^", "/cart/*pay", ".exe|", "track", "a+b(", None]
    rules_df = make_pattern_rules(
        spark,
        [*((pattern, "block") for pattern in blocklist), ("^casino-law^", "allow")],
    )
    cases = {
        "http://casino.org/": ("^casino^", "block"),
        "http://a.org/?game=CASINO": ("^casino^", "block"),
        "http://occasinos.org/": (None, "allow"),
        "http://a.org/casino-law/track": ("^casino-law^", "allow"),
        "http://m.ads.org": ("||ads^", "block"),
        "http://roads.org/x.ads/": (None, "allow"),
        "http://a.org/cart/7/repayment": ("/cart/*pay", "block"),
        "http://a.org/b.exe#top": (".exe|", "block"),
        "http://a.org/b.exe.html": (None, "allow"),
        "http://a.org/backtracking": ("track", "block"),
        "http://a.org/a+b(": ("a+b(", "block"),
        "http://casino.com/": (None, "allow"),
    }
    verdicts_df = evaluate_urls(
        make_df(spark, PAGE_SCHEMA, list(enumerate(cases))),
        rules_df.union(make_site_rules(spark)),
    )
    rows_by_id = collect_by_id(verdicts_df, "page_id")
    assert {
        url: (rows_by_id[n].pattern, rows_by_id[n].verdict)
        for n, url in enumerate(cases)
    } == cases


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = make_df(
        spark, "token string", [("com",)] * 9 + [("shop",)] * 5 + [("en",)] * 2
    )
    rules_df = make_site_rules(
        spark, [("shop.com", "/en/", "block"), ("shop.com", "/en", "block")]
    )
    index_df = index_rules(
        rules_df.union(make_pattern_rules(spark, [("shop", "block")])), tokens_df
    )
    assert dict(index_df.select("rule.name", "token").collect()) == {
        "shop.com/en/": "en",
        "shop.com/en": "shop",
        "shop": "",
    }


def test_handles_empty_rules_or_pages(spark):
    pages_df = make_df(spark, PAGE_SCHEMA, [(1, "http://a.com/")])
    assert (
        evaluate_urls(pages_df, make_site_rules(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )
    assert evaluate_urls(
        make_df(spark, PAGE_SCHEMA, []), make_site_rules(spark)
    ).isEmpty()
