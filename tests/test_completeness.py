"""Reconciling a topic with its stored tables."""

import datetime as dt

from bourse.operators.completeness import feed_completeness


def test_every_message_is_found_once_or_missing(spark):
    noon = dt.datetime(2026, 3, 10, 16, 0)
    sent = [(0, 0, noon), (0, 1, noon), (0, 1, noon), (0, 2, noon + dt.timedelta(days=1)),
            (1, 0, noon), (1, 1, dt.datetime(2026, 3, 11, 3, 0)),  # still 10 March in New York
            (None, 5, noon), (1, None, noon), (1, 9, None)]
    keys = "msg_partition int, msg_offset long"
    out = feed_completeness(spark.createDataFrame(sent, keys + ", received_at timestamp"),
                            spark.createDataFrame([(0, 0), (1, 0), (1, 77)], keys),
                            spark.createDataFrame([(0, 1)], keys))
    assert out.columns == ["msg_partition", "day", "messages", "redelivered", "archived", "quarantined", "missing"]
    assert sorted(map(tuple, out.collect())) == [
        (0, dt.date(2026, 3, 10), 2, 1, 1, 1, 0), (0, dt.date(2026, 3, 11), 1, 0, 0, 0, 1), (1, dt.date(2026, 3, 10), 2, 0, 1, 0, 1)]
