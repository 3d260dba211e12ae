"""Give not-modified revisits of a web archive the response they stand for.

A revisit record says that a page had not changed; its content is in an earlier
full response for the same address.  The latest earlier response is found by an
as-of join on the canonical address, split into spans of time so that an address
with very many captures is not handled in one task.  The validators of both
records are compared, and the headers of the revisit replace those of the stored
response where HTTP permits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

HEADERS = "array<struct<name:string,value:string>>"
#: Headers of a not-modified answer that describe its own message, not the stored one (RFC 9111, 3.2).
KEPT_FROM_RESPONSE = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                      "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te",
                      "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """An address without case in scheme and host, default port, fragment and dot-less empty path.

    Text that is no ``scheme://host`` address keeps its letters and loses only blanks and the fragment.
    """
    plain = F.regexp_replace(F.btrim(url), "#.*$", "")
    parts = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?]*)(.*)$"
    scheme, host, rest = (F.regexp_extract(plain, parts, i) for i in (1, 2, 3))
    port = F.when(F.lower(scheme) == "http", ":80$").when(F.lower(scheme) == "https", ":443$").otherwise(":$")
    path = F.when(rest == "", "/").when(F.startswith(rest, F.lit("?")), F.concat(F.lit("/"), rest)).otherwise(rest)
    return F.when(scheme == "", plain).otherwise(
        F.concat(F.lower(scheme), F.lit("://"), F.regexp_replace(F.lower(host), port, F.lit("")), path))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever the case of its name, or null."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored headers with those of a not-modified answer in place of their older values."""
    new = F.filter(F.coalesce(update, F.array().cast(HEADERS)),
                   lambda h: h["name"].isNotNull() & ~F.lower(h["name"]).isin(KEPT_FROM_RESPONSE))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(F.coalesce(stored, F.array().cast(HEADERS)),
                             lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), new)


def validator_state(response: Column, revisit: Column) -> Column:
    """``match``, ``mismatch`` or ``none``: entity tags compared weakly, else modification times, if both have them."""
    def compared(name: str, clean=lambda c: c) -> Column:
        a, b = clean(header(response, name)), clean(header(revisit, name))
        return F.when(a == b, "match").when(a != b, "mismatch")

    return F.coalesce(compared("etag", lambda tag: F.regexp_replace(F.btrim(tag), "^W/", "")),
                      compared("last-modified", F.btrim), F.lit("none"))


def resolve_revisits(records: DataFrame, span: str = "day") -> DataFrame:
    """One row for every revisit, with the response it stands for.

    ``records`` has record_id, url, captured_at (a timestamp), kind (``response``
    or ``revisit``), status and headers (an array of name and value).  Only
    responses with status 200 count as full.  Returns record_id, url (canonical),
    captured_at, response_id, state and headers.  The state is ``resolved``,
    ``unverified`` (no validator in common), ``mismatch`` (the page had changed:
    no response_id and its own headers only) or ``missing`` (no earlier response).

    A response counts as earlier only with an earlier time; of responses with one
    time the largest record_id is taken.  A revisit without url or time is
    ``missing``.  Repeated revisits give a row each, repeated responses count once;
    other columns are not read.
    """
    rows = records.select("record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "kind", "status",
                          F.col("headers").cast(HEADERS).alias("headers"))
    full = rows.where((F.col("kind") == "response") & (F.col("status") == 200) & F.col("url").isNotNull()
                      & F.col("captured_at").isNotNull() & F.col("record_id").isNotNull())
    revisits = rows.where(F.col("kind") == "revisit").withColumn("span", F.date_trunc(span, "captured_at"))
    # The times are found on narrow rows: the latest response of each time, then of each span of time.
    times = full.groupBy("url", "captured_at").agg(F.max("record_id").alias("id")).withColumn(
        "span", F.date_trunc(span, "captured_at"))
    latest = F.struct(F.col("captured_at").alias("at"), F.col("id").alias("id"))
    wanted = revisits.select("url", "span", "captured_at").distinct().where("url is not null and captured_at is not null")
    marks = times.select("url", "span", "captured_at", latest.alias("latest")).unionByName(
        wanted.withColumn("latest", F.lit(None).cast(times.select(latest).schema[0].dataType)))
    before = Window.partitionBy("url", "span").orderBy(F.unix_micros(F.col("captured_at").cast("timestamp")))
    within = marks.withColumn("own", F.max("latest").over(before.rangeBetween(Window.unboundedPreceding, -1)))
    spans = marks.groupBy("url", "span").agg(F.max("latest").alias("latest")).withColumn("earlier", F.max("latest").over(
        Window.partitionBy("url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))).drop("latest")
    found = cut_lineage(within.where(F.col("latest").isNull()).join(spans, ["url", "span"]).select(
        "url", "captured_at", F.coalesce("own", "earlier").alias("r")).select("url", "captured_at", "r.id", "r.at"))
    matched = revisits.drop("span", "kind", "status").join(found, ["url", "captured_at"], "left")
    # Revisits without a response share the null id; the second key spreads them over the tasks of the join.
    matched = matched.withColumn("spread", F.when(F.col("id").isNull(), F.xxhash64("record_id")).otherwise(0))
    # A record_id may be repeated, so address and time tell the response as well.
    key = ["id", "url", "at", "spread"]
    stored = full.select(F.col("record_id").alias("id"), "url", F.col("captured_at").alias("at"), F.lit(0).cast("long").alias("spread"),
                         F.col("headers").alias("stored")).groupBy(*key).agg(F.min("stored").alias("stored"))
    verdict = F.when(F.col("id").isNull(), "missing").otherwise(F.element_at(F.create_map(
        *map(F.lit, ("match", "resolved", "none", "unverified", "mismatch", "mismatch"))),
        validator_state(F.col("stored"), F.col("headers"))))
    usable = F.col("state").isin("resolved", "unverified")
    return matched.join(stored, key, "left").withColumn("state", verdict).select(
        "record_id", "url", "captured_at", F.when(usable, F.col("id")).alias("response_id"), "state",
        F.when(usable, merged_headers(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"))
