"""Written run pivots: one file per experiment and label, one combined."""

from __future__ import annotations

import glob
import os

from polylabel.plans import archive_jobs
from tests.conftest import data_dir


def _lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        out += open(f, encoding="utf-8").read().splitlines()
    return out


def test_pivot_files(spark, tmp_out):
    lines = archive_jobs.write_run_pivot(spark, data_dir("sf0.01"), out_dir=tmp_out)
    experiments = sorted({r["experiment"] for r in lines.collect()})
    assert experiments
    for exp in experiments:
        combined = _lines(os.path.join(tmp_out, "combined", f"experiment={exp}"))
        assert len(combined) == 24 * 8
        labels = [ln.split(";")[0] for ln in combined]
        assert labels == sorted(labels)
        assert [ln.split(";")[1] for ln in combined[:8]] == [
            "fp", "fp_rate", "fn", "fn_rate", "n_wrong", "wrong_rate", "n_right", "right_rate"]
        assert all(len(ln.split(";")) == 2 + 21 for ln in combined)
        per_label = glob.glob(os.path.join(tmp_out, "by_label", f"experiment={exp}", "label=*"))
        assert len(per_label) == 24
        assert all(len(_lines(p)) == 8 for p in per_label)
