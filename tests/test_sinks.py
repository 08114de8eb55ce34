"""Publishing and exports: round trips, replacement, views that follow their tables, ledger upserts."""

import csv
import json
import os

import pytest
from padron.plans import  eventlog, publish


def test_event_log_appends(spark, scratch):
    log = os.path.join(scratch, "log")
    ev = eventlog.run_events(spark.createDataFrame([(1, "r1")], "update_seq bigint, run_id string"), "2025-01-01T00:00:00")
    publish.append_log(spark, ev, log, "a")
    publish.append_log(spark, ev, log, "b")
    assert spark.read.json(log).count() == 2
