"""Racing-archive analytics on Spark.

The package turns a motor-racing results archive (races, entries, team points, qualifying and
the lap and pit-stop timing feeds) into the tables behind a championship dashboard: running
standings, season summaries, all-time leaderboards, career finish breakdowns, lap records and
outlier-trimmed lap and pit-stop distributions. Every analysis is a lazy DataFrame built from
built-in Spark expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial aggregation; nothing is collected to the driver.

Layout:
    sources    loading the archive (Parquet or CSV), typed ingestion with quarantine
    functions  column expressions (display names, position labels, clock labels)
    operators  reusable table operators (latest-by-key, exact quantiles, box statistics,
               running totals, ranks, rows at a group's minimum, top-k, ordered series)
    plans      the analyses, one module per dashboard area
    streaming  feed ingestion and live views with Structured Streaming
    jobs       one runner per analysis taking (spark, folder) with default arguments
"""

__all__ = ["jobs"]
