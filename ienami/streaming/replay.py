"""Backfill by replaying archived raw tables through a landing zone as newly arrived files."""

import os
from collections.abc import Callable, Sequence
from functools import partial

from ienami.session import run_concurrently
from ienami.sources.landing import Landing
from ienami.sources.raw import Feed, read_raw
from ienami.sources.warehouse import Warehouse


class FeedReplayer:
    """Exports each feed to CSV in one pass. Master data lands immediately; daily files are staged until delivered.

    The landing zone is stored in the warehouse. Rerunning a backfill delivers only the rows added to the archive
    since the previous run, so nothing is ingested into bronze twice.
    """

    def __init__(
        self, warehouse: Warehouse, data_dir: str | os.PathLike, feeds: Sequence[Feed]
    ):
        spark = warehouse.spark
        self.landing = Landing(spark, (warehouse.folder / "_backfill").path)
        self._waiting = []

        def export_feed(feed: Feed) -> None:
            new_rows_df = self.landing.not_yet_landed(
                feed, read_raw(spark, data_dir, feed.raw_table)
            )
            if new_rows_df is None:
                return
            if feed.daily:
                self._waiting.append(self.landing.prepare(feed, new_rows_df))
            else:
                self.landing.export(feed, new_rows_df)

        run_concurrently(spark, {feed: partial(export_feed, feed) for feed in feeds})
        self.days = sorted({day for export in self._waiting for day in export.days})

    def deliver(self, days: Sequence[str]) -> None:
        """Release the staged files for `days` to the landing zone."""
        for export in self._waiting:
            export.release_days(days)

    def day_by_day(self, run_load: Callable[[], object]) -> None:
        """Deliver each day in date order and call `run_load` after each, or once if no days are pending."""
        for days in [[day] for day in self.days] or [[]]:
            self.deliver(days)
            run_load()
