import math
import random
import re
import time
from itertools import chain, combinations

from sourcehealth.llm.url_filter import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged(spark, urls, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in judge_urls(pages, RULES, **options).collect()}


def test_hosts_paths_and_listed_rules(spark):
    cases = [
        ("http://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("https://www.example.com/de/1", "www.example.com", "/de/1", "example.com/de/", "block"),
        ("ftp://x.org/fr/a://b/", "x.org", "/fr/a://b/", "org/fr/", "allow"),
        ("https://x.org?q=/fr/", "x.org", "", None, "allow"),
        ("https://x.net", "x.net", "", None, "allow"),
        ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    found = judged(spark, [case[0] for case in cases], min_support=1.0)
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(found.items())] == [case[1:] for case in cases]


def test_mined_combinations_decide_the_other_pages(spark):
    # Made-up hosts: "pills" meets only blocked pages and "news" only allowed ones.
    urls = [f"http://pills.example.com/de/{k}" for k in range(30)] + [f"http://news.example.org/fr/{k}" for k in range(30)]
    urls += ["http://pills.example.com/it/9", "http://news.example.org/it/9", "http://other.shop/it/9", "http://news.example.org/it/9"]
    found = judged(spark, urls, min_support=0.1)
    assert [found[k].verdict for k in range(60, 64)] == ["block", "allow", "allow", "allow"]
    assert [found[k].rule for k in range(60, 64)] == [None] * 4


def plain_tokens(url):
    host, _, path = re.match(r"http://([^/?]*)(([^?]*))", url).groups()
    fields = url.partition("?")[2].split("&")
    return frozenset([f"host:{t}" for t in host.split(".")] + [f"path:{t}" for t in path.split("/") if t]
                     + [f"field:{f.partition('=')[0]}" for f in fields if f.partition("=")[0]])


def test_mined_rules_equal_a_list_of_all_token_sets(spark):
    rng = random.Random(2)
    urls = ["http://" + rng.choice(("a.", "b.", "")) + rng.choice(("example.com/de/", "shop.org/fr/", "shop.org/it/", "c.com/it/"))
            + "/".join(rng.sample(("x", "y", "z", "u/v"), rng.randrange(1, 4))) + rng.choice(("", "?q=1", "?q=2&r=3")) for _ in range(160)]
    found = judged(spark, urls, min_support=0.1, min_confidence=0.7)
    labels = [(plain_tokens(url), found[k].verdict) for k, url in enumerate(urls) if found[k].rule]
    tokens = sorted({token for own, _ in labels for token in own})
    rules = []
    for held in chain.from_iterable(combinations(tokens, size) for size in range(1, 5)):
        verdicts = [verdict for own, verdict in labels if own.issuperset(held)]
        for verdict in set(verdicts):
            n = verdicts.count(verdict)
            if n >= math.ceil(0.1 * len(labels)) and n / len(verdicts) >= 0.7:
                rules.append((n / len(verdicts), n / len(labels), verdict, held))
    assert rules
    for k, url in enumerate(urls):
        if not found[k].rule:
            best = max((rule for rule in rules if plain_tokens(url).issuperset(rule[3])), default=(None, None, "allow"))
            assert (found[k].confidence, found[k].verdict) == (best[0], best[2])


def test_a_long_shared_path_is_one_item(spark):
    shared = "/".join(f"part{k}" for k in range(30))
    urls = [f"http://a{k}.example.com/de/{shared}/{k}" for k in range(20)] + [f"http://b.org/fr/{k}" for k in range(980)] + ["http://c.shop/part7"]
    started = time.monotonic()
    found = judged(spark, urls)
    assert found[1000].verdict == "block" and time.monotonic() - started < 120


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []
