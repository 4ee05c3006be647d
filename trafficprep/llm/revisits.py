"""Resolve web-archive revisit records that say "not modified" to the response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficprep.session import stage

#: Headers that a 304 answer may update in the stored response (those that don't describe its body).
PERMITTED_HEADERS = [
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "server",
    "set-cookie",
    "vary",
]


def canonical_url(url: Column) -> Column:
    """One spelling for equivalent addresses: scheme and host in lower case, no default port,
    no fragment, and a path of at least a slash."""
    parts = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
    scheme, host, path, query = (F.regexp_extract(url, parts, i) for i in range(1, 5))
    scheme, host = F.lower(scheme), F.lower(host)
    host = F.when(scheme == "http", F.regexp_replace(host, ":80$", "")).otherwise(F.regexp_replace(host, ":443$", ""))
    path = F.when(path == "", "/").otherwise(F.rtrim(path))
    return F.when(scheme == "", F.trim(url)).otherwise(F.concat(scheme, F.lit("://"), host, path, F.rtrim(query)))


def _lower_names(headers: Column) -> Column:
    """The headers with names in lower case, the first value of each; none for a null map."""
    names = F.coalesce(F.array_distinct(F.transform(F.map_keys(headers), F.lower)), F.array().cast("array<string>"))
    entries = F.map_entries(headers)
    return F.map_from_arrays(names, F.transform(names, lambda n: F.filter(entries, lambda e: F.lower(e["key"]) == n)[0]["value"]))


def _validator(headers: str, name: str) -> Column:
    return F.regexp_replace(F.trim(F.col(headers)[name]), "^W/", "")


def resolve_revisits(
    records: DataFrame,
    id_col: str = "record_id",
    url_col: str = "url",
    time_col: str = "captured",
    status_col: str = "status",
    headers_col: str = "headers",
) -> DataFrame:
    """Match each 304 record with the latest full response (200) captured before it.

    ``headers`` is a map of strings; names match in any case. Records are matched by canonical
    URL. At equal times a response counts as earlier than a revisit, and the greatest id as the
    latest. Returns a row per 304 record: ``id, url`` (canonical), ``outcome, response_id`` and
    ``headers`` (those of the response, updated by the permitted ones of the revisit).

    ``outcome`` is ``resolved``, ``no earlier response`` (also for a null URL or time), or
    ``validators differ``: the revisit's ETag, or without one its Last-Modified, isn't that of the
    response. A revisit without validators matches only a response without any.

    Records are sorted by URL and time over all partitions. The last response before each
    partition's share of a URL is carried into it, so a URL of any size is spread over many tasks.
    """
    rows = records.where(F.col(status_col).isin(200, 304)).select(
        F.col(id_col).alias("id"),
        canonical_url(F.col(url_col)).alias("url"),
        F.col(time_col).alias("time"),
        (F.col(status_col) == 304).alias("revisit"),
        _lower_names(F.col(headers_col)).alias("headers"),
    )
    placed = stage(
        rows.where("revisit or (url is not null and time is not null)")
        .repartitionByRange("url", "time", "revisit", "id")
        .withColumn("slice", F.spark_partition_id()),
        "sorted-captures",
    )
    response = F.when(~F.col("revisit"), F.struct("id", "headers"))
    order = F.when(~F.col("revisit"), F.struct("time", "id"))
    before = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = stage(
        placed.groupBy("url", "slice")
        .agg(F.max_by(response, order).alias("last"))
        .select("url", "slice", F.last("last", ignorenulls=True).over(before).alias("carried")),
        "carried-responses",
    )
    here = Window.partitionBy("url", "slice").orderBy("time", "revisit", "id").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        placed.withColumn("near", F.last(response, ignorenulls=True).over(here))
        .where("revisit")
        .join(carried, ["url", "slice"], "left")
        .select("id", "url", "headers", F.when(F.col("time").isNotNull(), F.coalesce("near", "carried")).alias("response"))
        .select("id", "url", "headers", F.col("response.id").alias("response_id"), F.col("response.headers").alias("stored"), "response")
    )
    etag, modified = _validator("headers", "etag"), _validator("headers", "last-modified")
    stored_etag, stored_modified = _validator("stored", "etag"), _validator("stored", "last-modified")
    same = (
        F.when(etag.isNotNull(), etag.eqNullSafe(stored_etag))
        .when(modified.isNotNull(), modified.eqNullSafe(stored_modified))
        .otherwise(stored_etag.isNull() & stored_modified.isNull())
    )
    outcome = F.when(F.col("response").isNull(), "no earlier response").when(same, "resolved").otherwise("validators differ")
    update = F.map_filter("headers", lambda name, _value: name.isin(PERMITTED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _value: ~F.map_contains_key(update, name)), update)
    return found.withColumn("outcome", outcome).select(
        "id",
        "url",
        "outcome",
        F.when(F.col("outcome") == "resolved", F.col("response_id")).alias("response_id"),
        F.when(F.col("outcome") == "resolved", merged).alias("headers"),
    )
