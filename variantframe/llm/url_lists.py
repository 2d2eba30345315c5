"""URL filtering against dated lists, as of the time each page was fetched.

List entries say from which day on a pattern is listed or no longer listed.
They become validity intervals, and each capture is judged by the intervals
that were open on its day.  A pattern is a domain, which covers its
subdomains, or a domain and path, which covers what starts with it.  Slashes
at the end of a path make no difference; a domain and a slash alone cover all
pages of that host, but not its subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize


def without_last_slashes(address: Column) -> Column:
    """A host and path without slashes at the end, except the one that stands for the whole host."""
    short = F.rtrim(address, F.lit("/"))
    return F.when(address.contains("/") & ~short.contains("/"), F.concat(short, F.lit("/"))).otherwise(short)


def validity(entries: DataFrame) -> DataFrame:
    """pattern and intervals (category, valid_from, valid_to; end exclusive, null if still open).

    ``entries`` has pattern, category, day and listed (false ends a listing).
    Of several entries for a pattern, category and day, a listing one counts;
    patterns that differ in case or last slashes only are one.
    There is one row per pattern; its intervals are at most one per category and day.
    """
    daily = (entries.where("pattern IS NOT NULL AND day IS NOT NULL AND listed IS NOT NULL")
             .groupBy(without_last_slashes(F.lower("pattern")).alias("pattern"), "category", F.col("day").cast("date").alias("day"))
             .agg(F.max("listed").alias("listed")))
    until = F.lead("day").over(Window.partitionBy("pattern", "category").orderBy("day"))
    return (daily.withColumn("until", until).where("listed").groupBy("pattern").agg(F.array_sort(F.collect_list(
        F.struct("category", F.col("day").alias("valid_from"), F.col("until").alias("valid_to")))).alias("intervals")))


def patterns(url: Column) -> Column:
    """All patterns that would cover a URL: its host's domains, and its host with each start of its path."""
    bare = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(bare, "^[^/]*", 0), r"\.?(?::\d*)?$", "")
    labels, steps = F.split(host, r"\."), F.split(F.regexp_extract(F.rtrim(bare, F.lit("/")), "^[^/]*/(.*)$", 1), "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size(steps)),
                        lambda n: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, n), "/")))
    return F.array_distinct(F.concat(domains, paths))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per row of ``captures`` (page_id, url, fetched_at) with what listed its URL on that day.

    Returns page_id, url, fetched_at, matches (pattern, category, valid_from,
    valid_to) and blocked.  A null url or time matches nothing, and so does
    everything where ``entries`` is empty.  Repeated rows are judged alike;
    other columns are ignored.
    """
    lists = materialize(validity(entries))
    seen = captures.select("page_id", "url", F.col("fetched_at"))
    # A verdict depends on URL and day only, so equal captures are judged once.
    asked = seen.where("url IS NOT NULL").select("url", F.to_date("fetched_at").alias("day")).distinct()
    open_then = F.filter("intervals", lambda i: (i["valid_from"] <= F.col("day"))
                         & (i["valid_to"].isNull() | (F.col("day") < i["valid_to"])))
    found = (asked.select("url", "day", F.explode(patterns(F.col("url"))).alias("pattern")).join(lists, "pattern")
             .select("url", "day", "pattern", F.explode(open_then).alias("i"))
             .groupBy("url", "day").agg(F.array_sort(F.collect_list(F.struct("pattern", "i.*"))).alias("matches")))
    return (seen.withColumn("day", F.to_date("fetched_at")).join(found, ["url", "day"], "left")
            .select("page_id", "url", "fetched_at", "matches", F.col("matches").isNotNull().alias("blocked")))
