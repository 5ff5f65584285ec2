"""Check that the README examples run and that the README lists every job."""

import re
import shutil
from pathlib import Path

from tests.support import to_csv_text, runs
from yieldlens.queries.catalogue import discover_jobs

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_examples_run(spark, data_root, tmp_path):
    for dir_name in ("exports", "data"):
        (tmp_path / dir_name).mkdir()
    (tmp_path / "exports/bay1.csv").write_text(to_csv_text(runs(12, 3)))
    shutil.copy(data_root / "sf0.001/log_feed.parquet", tmp_path / "data")
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(re.sub(r'"(\w+/)"', rf'"{tmp_path}/\1"', example), {"spark": spark})


def test_readme_lists_every_job():
    assert [name for name in discover_jobs() if f"`{name}`" not in README] == []
