"""Compacted landing files and published zones (lines and sales made up for the test)."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from lakeledger.operators.enrich import enrich_sales
from lakeledger.schema import RAW_LINE_SCHEMA
from lakeledger.sources import compaction
from lakeledger.sources.publish import SalesZone

T0 = dt.datetime(2025, 7, 2)


@pytest.mark.parametrize("part_lines", [200_000, 40])
def test_compaction_keeps_lines_and_limits_files(spark, part_lines, monkeypatch):
    monkeypatch.setattr(compaction, "PART_LINES", part_lines)  # small parts split each folder's sums
    rows, want = [], defaultdict(list)
    for day, files, size in ((1, 30, 9), (2, 1, 1), (3, 4, 60)):
        folder = f"raw/year=2025/month=07/day={day:02d}/"
        for f in range(files):
            lines = [f'{{"sale_id":"é{day}-{f}-{n}"}}' for n in range(size)] + ["", " ", "broken {", "broken {"]
            rows += [(f"{folder}{f}.json", n, line, T0) for n, line in enumerate(lines, 1)]
            want[folder] += [line for line in lines if line.strip()]
    late = T0 + dt.timedelta(1)
    rows += [("raw/year=2025/month=07/day=02/0.json", n, line, late) for n, line in enumerate(["new", "x" * 5000], 1)]
    want["raw/year=2025/month=07/day=02/"] = ["new", "x" * 5000]
    rows += [("raw/year=2025/month=07/day=04/a.json", 1, "", T0), ("raw/year=2025/month=07/day=04/a.csv", 1, "sale_id", T0)]
    target, root = 1000, tempfile.mkdtemp(prefix="compact-") + "/new"
    found = {r.folder: r for r in compaction.compact_raw_zone(spark.createDataFrame(rows, RAW_LINE_SCHEMA), root, target).collect()}
    assert {f: (r.files_before, r.lines) for f, r in found.items()} == {
        "raw/year=2025/month=07/day=01/": (30, 330), "raw/year=2025/month=07/day=02/": (1, 2),
        "raw/year=2025/month=07/day=03/": (4, 248), "raw/year=2025/month=07/day=04/": (1, 0),
    }
    for folder, r in found.items():
        files = list(Path(root, folder.removeprefix("raw/")).glob("part-*"))
        texts = [f.read_text().split("\n")[:-1] for f in files]
        assert Counter(line for t in texts for line in t) == Counter(want[folder])
        assert len(files) == r.files_after <= (1 + r.text_bytes // target if r.lines else 0)
        assert all(len(t) == 1 or sum(len(line.encode()) for line in t) <= 2 * target or "x" * 5000 in t for t in texts)
