"""The command line lists the queries and runs one."""

from __future__ import annotations

import os
import tempfile

from ledgerline.__main__ import main
from ledgerline.plans.catalog import QUERIES


def test_list(capsys):
    assert main(["--list"]) == 0
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(QUERIES)


def test_run_and_write(spark, data_root):
    out = f"{tempfile.mkdtemp(prefix='ledgerline-cli-')}/summary"
    assert main(["recon_summary", f"{data_root}/sf0.001", "--write", out]) == 0
    assert any(name.startswith("part-") for name in os.listdir(out))
