"""Streaming feed loads. Each delivery date is one run, so a later delivery takes precedence regardless of ``updated``."""

from __future__ import annotations

from collections.abc import Sequence

from portledger.plans.feeds import Feed
from portledger.plans.ledger import FULL_LOAD_CONSUMER
from portledger.plans.loads import store_masters
from portledger.streaming.deliveries import StreamJob
from portledger.streaming.open_dates import OpenDateState, MergeMastersFn


def build_load_job(
    merge_masters: MergeMastersFn, name: str, feeds: Sequence[Feed]
) -> StreamJob:
    """Build a full load job for the feeds that delegates the master table merges to ``merge_masters``."""
    state = OpenDateState(name, feeds, merge_masters)
    return StreamJob(
        name,
        {feed: feed.table.columns for feed in feeds},
        state.load,
        FULL_LOAD_CONSUMER,
        state.last_date,
    )


def load_job(*feeds: Feed) -> StreamJob:
    """Build a job that updates the feeds' masters, archives and error log. Archives are purged as deliveries advance."""
    name = "-".join(["load", *sorted(feed.name for feed in feeds)])
    return build_load_job(
        lambda step, loads, changed_feeds, _: store_masters(step, loads, changed_feeds),
        name,
        feeds,
    )
