"""Retries called for by the stream, against one pass over all responses in plain Python."""

from datetime import datetime, timedelta

import pytest

from marquee import jobs
from marquee.plans.ingest import classify_responses


def expected(lookups) -> set:
    rows = sorted(classify_responses(lookups).collect(), key=lambda r: (r.fetched_at, r.request_id))
    clock, failures, waiting, called = rows[-1].fetched_at, {}, {}, set()
    for row in rows:
        title = row.requested_title
        if title in waiting and waiting[title][3] < row.fetched_at:
            called.add(waiting[title])
        waiting.pop(title, None)
        failures[title] = failures.get(title, 0) + 1 if row.status in ("fetch_error", "malformed") else 0
        if failures[title]:
            pause = timedelta(days=min(2 ** (failures[title] - 1), 32))
            waiting[title] = (row.request_id, title, failures[title], row.fetched_at + pause)
    return called | {retry for retry in waiting.values() if retry[3] <= clock}


def rows_of(frame) -> set:
    rows = [tuple(r) for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retries_of_all_responses(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = rows_of(jobs.streaming_lookup_retries(spark, data_dir))
    assert found == expected(jobs.raw_tables(spark, data_dir).lookups) and found
