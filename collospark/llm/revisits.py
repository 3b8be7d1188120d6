"""Resolution of not-modified revisits in web archives.

When a page has not changed since an earlier crawl, an archive stores a
``revisit`` record: the headers of a 304 answer and no body.  Each is resolved
to the latest earlier full response of the same canonical URL, provided that
their validators agree, and gets that response's headers, updated as a cache
would update them.

The records are sorted by URL and time over all tasks.  Within a task a window
finds the latest response; a URL whose captures span several tasks hands its
latest response on from one to the next.  So a URL with a third of all
captures is spread over many tasks like any other data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collospark.operators.sizing import broadcast_if_small
from collospark.session import checkpoint_root

# Headers of the stored response that a 304 answer must not replace: those
# that describe the stored body, and those that concern one connection only.
STORED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
MAX_HANDED_ON = 100_000


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    Scheme, ``www.``, default ports, fragments, ``utm_`` parameters and a
    trailing slash are dropped, and the host is in lower case.
    """
    bare = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*\z", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    bare = F.regexp_replace(bare, r"(?<=[?&])utm_[^&]*(&|\z)", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r"^www[0-9]*\.", ""), r":(80|443)\z", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(bare, r"^[^/?]*", ""), r"[?&/]+\z", ""))


def _lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that differ in case only, the last counts."""
    names = F.transform(F.map_keys(headers), F.lower)
    last = F.filter(F.sequence(F.lit(1), F.size(names)),
                    lambda at: ~F.array_contains(F.slice(names, at + 1, F.size(names)), F.get(names, at - 1)))
    entries = F.transform(last, lambda at: F.struct(F.get(names, at - 1), F.get(F.map_values(headers), at - 1)))
    return F.when(F.size(headers) > 0, F.map_from_entries(entries)).otherwise(
        F.create_map().cast("map<string,string>"))


def validators_agree(revisit: Column, response: Column) -> Column:
    """Whether a 304 answer can belong to a response: equal entity tags, else equal modification dates.

    Weak and strong tags compare alike.  An answer without a validator that
    the response has as well agrees with it.
    """
    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], r"^W/", "")
    return F.coalesce(tag(revisit) == tag(response), revisit["last-modified"] == response["last-modified"],
                      F.lit(True))


def merge_headers(stored: Column, update: Column) -> Column:
    """The stored headers with those of a 304 answer in their place, where permitted."""
    merged = F.map_zip_with(stored, update, lambda name, old, new: F.when(
        name.isin(*STORED_HEADERS), old).otherwise(F.coalesce(new, old)))
    return F.map_filter(merged, lambda _, value: value.isNotNull())


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve every revisit: record_id, url, captured_at, outcome, refers_to and headers.

    ``records`` has record_id, record_type (``response`` or ``revisit``), url,
    captured_at and headers (a map).  ``outcome`` is ``resolved``; ``changed``
    when the validators of the latest earlier response disagree; or
    ``missing`` when there is no earlier response.  Only resolved revisits
    have ``refers_to``, the id of the response that holds the body; the others
    keep their own headers.

    A response at the very time of a revisit counts as earlier; of several at
    one time, the one with the largest record_id counts.  Revisits without a
    url or time are ``missing``, null headers are empty, and repeated rows give
    repeated results.
    """
    checkpoint_root(records.sparkSession)
    is_response = F.col("record_type") == "response"
    events = records.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", (~is_response).alias("_revisit"),
        _lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"))
    full = ~F.col("_revisit") & F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    order = ["captured_at", "_revisit", "record_id"]
    placed = (events.withColumn("_response", F.when(full, F.struct("record_id", "headers")))
              .repartitionByRange("url", *order).withColumn("_part", F.spark_partition_id()).checkpoint())

    before = Window.partitionBy("_part", "url").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_parts = Window.partitionBy("url").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max_by("_response", F.when(F.col("_response").isNotNull(), F.struct("captured_at", "record_id")))
    handed_on = (placed.groupBy("_part", "url").agg(latest.alias("_latest"))
                 .withColumn("_earlier", F.last("_latest", ignorenulls=True).over(earlier_parts))
                 .where(F.col("_earlier").isNotNull())
                 .select("_part", "url", "_earlier"))
    found = (placed.withColumn("_near", F.last("_response", ignorenulls=True).over(before)).where("_revisit")
             .join(broadcast_if_small(handed_on, MAX_HANDED_ON), ["_part", "url"], "left")
             .withColumn("_found", F.when(F.col("captured_at").isNotNull(), F.coalesce("_near", "_earlier"))))
    stored = F.col("_found.headers")
    outcome = (F.when(F.col("_found").isNull(), "missing")
               .when(validators_agree(F.col("headers"), stored), "resolved").otherwise("changed"))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", F.when(resolved, F.col("_found.record_id")).alias("refers_to"),
        F.when(resolved, merge_headers(stored, F.col("headers"))).otherwise(F.col("headers")).alias("headers"))
