"""URL verdicts against plain parsing; all hosts are made up for the tests."""

from visitlens.llm.url_rules import RULES, by_rarest_token, judged_urls, mined_rules, url_tokens


def plain(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = rest
    for sign in "/?#":
        host = host.split(sign, 1)[0]
    path = rest[len(host):].split("?", 1)[0].split("#", 1)[0]
    host = "".join(x.lower() if "A" <= x <= "Z" else x for x in host)
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def check(pages):
    urls = {r.page_id: r.url for r in pages.collect()}
    rows = judged_urls(pages).collect()
    assert len(rows) == pages.count()
    for r in rows:
        host, path, rule, verdict = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "http://A.NET", "http://a.net/", "x://ÄB.Example.NET/en/1?x=/de/#y",
            "http://example.net/en", "http://example.com/de/?q", "http://notexample.com/de/", "http://a.org?/fr/",
            "http://a.org/fr/\nx", "http://a.b://c.net/", "http://u@h.org:80/fr/1", "http://a.net/", "http://verdict=block.net/",
            "http://verdict=allow.com//block", "http://allow.com///block//allow/"]
    check(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"))
    check(spark.createDataFrame([], "page_id bigint, url string, host string"))


def test_mined_rules_spread_verdicts(spark):
    rows = [(["com", "/de", str(i)], "block") for i in range(50)] + [(["com", "/en", str(i)], "allow") for i in range(50)]
    found = {tuple(sorted(r.tokens)): r.verdict for r in mined_rules(
        spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.1).collect()}
    assert found == {("/de",): "block", ("/de", "com"): "block", ("/en",): "allow", ("/en", "com"): "allow"}


def test_generated_pages(spark, mid_dir):
    check(spark.read.parquet(f"{mid_dir}/pages.parquet"))


def test_mined_verdicts_against_a_plain_matcher(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/pages.parquet")
    rows = judged_urls(pages).withColumn("tokens", url_tokens()).collect()
    places = {(r.host, r.path): (r.tokens, r.verdict) for r in rows if r.rule}
    given = spark.createDataFrame(list(places.values()), "tokens array<string>, verdict string")
    rules = [(r.confidence, len(r.tokens), r.support, r.verdict, set(r.tokens)) for r in mined_rules(given).collect()]
    told = 0
    for row in rows:
        fitting = [r for r in rules if r[4] <= set(row.tokens)]
        if not row.rule:
            best = max((r[:3] for r in fitting), default=None)
            assert row.verdict in {r[3] for r in fitting if r[:3] == best} if fitting else row.verdict == "allow"
            told += bool(fitting)
    assert rules and told


def test_rules_are_indexed_by_their_rarest_token(spark):
    rules = spark.createDataFrame([(["com", "/de"], "block", 1.0, 0.5), (["com", "/x"], "allow", 1.0, 0.5)],
                                  "tokens array<string>, verdict string, confidence double, support double")
    asked = spark.createDataFrame([("com",)] * 9 + [("/de",)] * 3, "token string")
    found = {r.mined.verdict: r.token for r in by_rarest_token(rules, asked).collect()}
    assert found == {"block": "/de", "allow": "/x"}
