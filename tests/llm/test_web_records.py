"""URL filters and revisit resolution against row-by-row answers."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from collospark.llm.revisits import canonical_url, resolve_revisits
from collospark.llm.url_filters import filter_urls, page_text, thin_addresses

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}
BLOCKED = {"bad.net", "worse.example.org", "#h7.net/es/", "#h8.net", "#x.com/de"}


def verdict(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    rule = max(fitting, key=len, default=None)
    blocked = f"#{host}{path}" in BLOCKED or any(f".{host}".endswith("." + b) for b in BLOCKED)
    return host, path, rule, RULES.get(rule) or ("block" if blocked else "allow")


def test_urls_are_judged_exactly(spark):
    pick = random.Random(12)
    hosts = ["example.org", "a.Example.org", "org", "xorg", "bad.net", "www.bad.net", "notbad.net", "x.com", "", "a..b",
             "worse.example.org", *(f"h{n}.net" for n in range(300)), *["h7.net", "h8.net"] * 20]
    urls = [None, "", "no scheme", "http://", "http://bad.net", "x://y://z"] + [
        f"http://{pick.choice(hosts)}{pick.choice(['', '/', '/es/', '/es', '/en/12', '/de/x', '?a=/es/', '#/es/'])}"
        for _ in range(1500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("host", F.lit("own"))
    blocked = spark.createDataFrame([(b,) for b in BLOCKED], "key string")
    for max_bytes in (1 << 20, 0):  # by filters, and joined
        rows = filter_urls(pages, RULES, blocked, max_bytes).collect()
        assert len(rows) == len(urls)
        assert [(r.page_id, r[1:]) for r in rows if r[1:] != verdict(urls[r.page_id])] == []


def test_addresses_and_hosts_without_text_are_listed(spark):
    full = "<p>" + " ".join(f"word{n}" for n in range(60)) + "</p>"
    menu = f"<nav>{full}</nav><script>{full}</script><!-- {full} --><p>few words</p>"
    pages = [(f"http://good.org/{n}", full) for n in range(12)] + [(f"http://bad.org/{n}", menu) for n in range(12)]
    pages += [("http://Good.org/thin?a", None), ("http://good.org/mixed?a", menu), ("http://good.org/mixed?b", full),
              ("http://good.org/same", "<p>again " * 500), (None, full), ("no host", None)]
    keys = thin_addresses(spark.createDataFrame(pages, "url string, html string"))
    assert sorted(r.key for r in keys.collect()) == sorted(
        ["#good.org/thin", "#good.org/same", "bad.org", *(f"#bad.org/{n}" for n in range(12))])


def test_page_text_of_odd_pages(spark):
    odd = {"<nav>a</nav>b<br>c": "b c", "a<script>x": "a", "<" * 300_000: "<" * 300_000, "<nav " * 100_000: "", "": ""}
    rows = spark.createDataFrame([(h,) for h in odd], "html string").select("html", page_text(F.col("html")).alias("text"))
    assert {r.html: r.text for r in rows.collect()} == odd


def test_urls_without_rules_pages_or_blocked_hosts(spark):
    pages = spark.createDataFrame([(1, "http://a.b/")], "page_id bigint, url string")
    none = spark.createDataFrame([], "key string")
    assert filter_urls(pages, {}, none).first().verdict == "allow"
    assert filter_urls(pages.limit(0), RULES, none).count() == 0


def test_canonical_urls(spark):
    same = ["http://www.A.org/x/?utm_source=f#top", "https://a.org:443/x", "a.org/x?"]
    rows = spark.createDataFrame([(u,) for u in same], "url string").select(canonical_url(F.col("url")).alias("u"))
    assert {r.u for r in rows.collect()} == {"a.org/x"}


def test_revisits_take_the_latest_earlier_response(spark):
    """One url holds most captures, so its rows span several tasks."""
    pick = random.Random(13)
    start = dt.datetime(2024, 1, 1)
    records = []
    for n in range(600):
        tag = pick.choice(['"one"', 'W/"one"', '"two"'])
        records.append((n, pick.choice(["response", "revisit", "revisit", "revisit"]),
                        pick.choice(["http://hot.org/", "http://hot.org/", f"http://h{n % 20}.org/"]),
                        start + dt.timedelta(minutes=pick.randrange(400)),
                        {"ETag": tag, "Content-Length": str(n), "Date": f"d{n}"}))
    records += [(900, "revisit", None, start, None), (901, "revisit", "http://hot.org/", None, {}),
                (902, "response", "http://only.org", start, None), (903, "revisit", "http://only.org", start, None)]
    table = spark.createDataFrame(
        records, "record_id bigint, record_type string, url string, captured_at timestamp, headers map<string,string>")
    rows = {r.record_id: r for r in resolve_revisits(table.withColumn("outcome", F.lit("own"))).collect()}
    assert len(rows) == sum(r[1] == "revisit" for r in records)
    for number, kind, url, at, headers in records[:600]:
        if kind == "response":
            continue
        earlier = [r for r in records[:600] if r[1] == "response" and r[2] == url and r[3] <= at]
        last = max(earlier, key=lambda r: (r[3], r[0]), default=None)
        row = rows[number]
        if last is None:
            assert (row.outcome, row.refers_to) == ("missing", None)
        elif last[4]["ETag"].removeprefix("W/") != headers["ETag"].removeprefix("W/"):
            assert (row.outcome, row.refers_to) == ("changed", None)
        else:
            assert (row.outcome, row.refers_to) == ("resolved", last[0])
            assert row.headers == {"etag": headers["ETag"], "date": headers["Date"], "content-length": str(last[0])}
    assert [rows[n].outcome for n in (900, 901, 903)] == ["missing", "missing", "resolved"]
