"""The command line runs a named query and writes its result."""

from __future__ import annotations

import os
import tempfile

from pricestar.cli import main


def test_main_writes_the_result(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "dim_status")
    main(["dim_status", os.path.join(data_dir, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 3
