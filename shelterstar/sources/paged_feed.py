"""Fetching a run of the paged JSON outcome feeds (``$limit`` / ``$offset`` / ``$order`` paging).

Instead of requesting pages one after another on one machine, several readers share the pages
of each feed, every reader a Spark task that takes each n-th page until it meets one that is
not full.  So the end is found without knowing the number of rows, after at most one extra
request for each reader.

The result has the shape of the stored ``feed_pages`` table, so ``sources.feed`` judges, decodes
and lands it.  A request that still fails after its repeats becomes a row with its status: the
attempt is then incomplete and its run date fails.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shelterstar.sources.tables import FEED_PAGES_SCHEMA

# (feed, offset, limit) -> (HTTP status, body); called on the executors
Request = Callable[[str, int, int], tuple[int, str]]
NO_ANSWER = 0


def page_url(url: str, order: str, offset: int, limit: int) -> str:
    """The URL of one page."""
    query = urllib.parse.urlencode({"$limit": limit, "$offset": offset, "$order": order})
    return f"{url}{'&' if '?' in url else '?'}{query}"


def http_request(urls: dict[str, str], order: str, timeout: float = 60) -> Request:
    """Requests over HTTP to the URL of each feed.

    order must name columns that are unique together, or pages can repeat and miss rows.
    """

    def request(feed: str, offset: int, limit: int) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(page_url(urls[feed], order, offset, limit), timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, str(e.reason)

    return request


def answer(request: Request, feed: str, offset: int, limit: int, tries: int, wait: float) -> tuple[int, str]:
    """The first answer with status 200, or the last failure; waits twice as long before each repeat."""
    for n in range(tries):
        if n:
            time.sleep(wait * 2 ** (n - 1))
        try:
            status, body = request(feed, offset, limit)
        except OSError as e:
            status, body = NO_ANSWER, str(e)
        if status == 200:
            break
    return status, body


def is_full(body: str, limit: int) -> bool:
    try:
        return len(json.loads(body)) >= limit
    except ValueError:
        return False


def fetch_run(
    spark: SparkSession,
    request: Request,
    feeds: Sequence[str],
    run_date: dt.date,
    attempt: int = 1,
    limit: int = 50_000,
    readers: int = 16,
    tries: int = 5,
    wait: float = 1.0,
) -> DataFrame:
    """All pages of the feeds, as one attempt of run_date.

    Every use of the result sends the requests again, so write it before working on it.
    """
    feeds = list(feeds)

    def read_pages(tasks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task in (int(i) for frame in tasks for i in frame["id"]):
            feed_no, page = divmod(task, readers)
            more = True
            while more:
                status, body = answer(request, feeds[feed_no], page * limit, limit, tries, wait)
                row = (
                    page * len(feeds) + feed_no, feeds[feed_no], run_date, attempt, page * limit, limit,
                    pd.Timestamp.now("UTC"), status, body,
                )
                yield pd.DataFrame([row], columns=FEED_PAGES_SCHEMA.fieldNames())
                more = status == 200 and is_full(body, limit)
                page += readers

    tasks = len(feeds) * readers
    return spark.range(0, tasks, numPartitions=max(tasks, 1)).mapInPandas(read_pages, FEED_PAGES_SCHEMA)
