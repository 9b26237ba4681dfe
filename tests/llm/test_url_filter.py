from aerostar.llm.url_filter import example_addresses, judge_addresses

URLS = {
    1: ("https://Sub.Example.ORG/es/9?x=/y", "sub.example.org", "/es/9", "example.org/es/", "block"),
    2: ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    3: ("http://example.org/en/2#/fr/", "example.org", "/en/2", "org/", "allow"),
    4: ("http://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    5: ("http://notcom/fr/", "notcom", "/fr/", None, None),
    6: ("http://a.org", "a.org", "", None, None),
    7: (None, "", "", None, None),
    8: ("example.org/es/1", "", "", None, None),
    9: ("http://b.com?u=http://x.org/", "b.com", "", None, None),
    10: ("x\n://É.com/de/\n1", "É.com", "/de/\n1", "com/de/", "block"),
}


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(k, v[0], "clash") for k, v in URLS.items()], "page_id long, url string, host string")
    rows = {r.page_id: r for r in judge_addresses(pages, example_addresses(spark)).collect()}
    for key, (_, host, path, rule, verdict) in URLS.items():
        row = rows[key]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_the_model_learns_addresses_no_rule_decides(spark):
    address = lambda i, bad: f"http://site{i}.net/{'casino-bonus' if bad else 'garden-notes'}/{i * 7}"
    labelled = spark.createDataFrame([(address(i, i % 2), "block" if i % 2 else "allow") for i in range(200)],
                                     "url string, verdict string")
    pages = spark.createDataFrame([(i, address(i, i % 2)) for i in range(1000, 1100)], "page_id long, url string")
    rows = judge_addresses(pages, labelled, rules=()).collect()
    assert sum((r.verdict == "block") == bool(r.page_id % 2) for r in rows) > 95
    assert judge_addresses(pages.limit(0), labelled.limit(0)).count() == 0
