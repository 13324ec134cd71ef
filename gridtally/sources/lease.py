"""Lets one writer at a time work on a table, with nothing but its file system.

Writers queue up by numbered tickets in a folder beside the table.  This needs
no atomic "create if absent", which not every store has; it is enough that a
written file shows up in later listings.  A writer renews its ticket while it
works.  One that died stops doing so, and the others pass it by.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gridtally.sources.tables import modified_times, remove_own, touch


class TableBusy(TimeoutError):
    """Another writer held the table for longer than the caller would wait."""


@contextmanager
def exclusive(
    spark: SparkSession, path: str, wait_s: float = 86_400.0, renew_s: float = 15.0, dead_s: float = 180.0
) -> Iterator[None]:
    """Holds the table at ``path`` alone for the time of a ``with`` block.

    Waits up to ``wait_s`` seconds for its turn.  The table is free again when
    the block ends, also by an error.  A writer whose ticket was not renewed
    for ``dead_s`` seconds counts as dead.
    """
    folder, me = f"{path.rstrip('/')}_lease", uuid.uuid4().hex
    choosing = f"{folder}/choosing-{me}"
    own, done = [choosing], threading.Event()

    def others() -> dict[str, int]:
        """Files of living writers: age is told by the newest file, so by the storage's clock."""
        touch(spark, own[-1])
        times = modified_times(spark, folder)
        now = max(times.values(), default=0)
        return {name: t for name, t in times.items() if now - t < dead_s * 1000}

    def renew() -> None:
        while not done.wait(renew_s):
            touch(spark, own[-1])

    # a number is drawn between two marks: whoever starts later sees it and draws a higher one
    taken = [int(name.split("-")[1]) for name in others() if name.startswith("ticket-")]
    own.append(f"{folder}/ticket-{1 + max(taken, default=0):012d}-{me}")
    touch(spark, own[-1])
    remove_own(spark, choosing)
    keeper = threading.Thread(target=renew, daemon=True)
    try:
        until, pause = time.monotonic() + wait_s, 0.05
        # two listings: nobody who was drawing during the first can be missed by the second
        while any(n.startswith("choosing-") for n in others()) or min(n for n in others() if n.startswith("ticket-")) not in own[-1]:
            if time.monotonic() > until:
                raise TableBusy(f"{path} is still held by another writer after {wait_s:g} s")
            time.sleep(pause)
            pause = min(2 * pause, 2.0)
        keeper.start()
        yield
    finally:
        done.set()
        if keeper.ident is not None:
            keeper.join()
        remove_own(spark, own[-1])
