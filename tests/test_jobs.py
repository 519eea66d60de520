"""Jobs that write: keyed text, run folders, ingest with quarantine, store rewrites, manifests."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from weblens.operators import ingest
from weblens.plans import queries


def test_command_line_runs_a_report(spark, scratch):
    from weblens.__main__ import main

    logs = f"{scratch}/logs"
    os.makedirs(logs)
    with open(f"{logs}/access_log", "w") as fh:
        # Invented log lines.
        fh.write('h1 - - [01/Mar/2024:10:00:00 +0100] "GET /a HTTP/1.1" 200 5\n'
                 'h1 - - [01/Mar/2024:12:00:00 +0100] "GET /a HTTP/1.1" 200 5\n')
    assert main(["report_repeats", logs, f"{scratch}/out"]) == 0
    (line,) = [r.value for r in spark.read.text(f"{scratch}/out").collect()]
    assert line == '"h1"\t[["/a"],2]'
    assert main(["no_such_job", logs]) == 2
