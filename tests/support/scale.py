"""Exercise the code paths for large tables with only a few hundred rows."""

from contextlib import contextmanager

import pytest

from martwright.operators import merge, skew, snapshot
from martwright.plans.deals import compaction
from martwright.streaming import winners


@contextmanager
def small_counts_as_huge():
    """Lower thresholds so about two dozen rows make a hot key and any stored table, batch or month counts as large."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_SAMPLE", 2)
        patch.setattr(merge, "LARGE_TABLE_BYTES", 0)
        patch.setattr(snapshot, "MAX_BROADCAST_BYTES", 0)
        patch.setattr(winners, "MAX_NAMED_KEYS", 0)
        patch.setattr(compaction, "ROWS_PER_FILE", 20)
        yield
