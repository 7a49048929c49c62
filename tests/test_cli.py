"""The command line lists and runs named jobs."""

import json
import os

from talentlake.__main__ import job_names, main
from tests.conftest import data_dir


def test_job_names_cover_the_named_jobs():
    names = set(job_names())
    assert {"clean_jobs", "load_warehouse", "daily_refresh", "stream_github_events",
            "rank_categories", "unnest_pages"} <= names
    assert "new_lake" not in names


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "cli_rank_categories")
    assert main(["run", "rank_categories", "--input", data_dir("sf0.01"), "--output", out,
                 "--format", "json"]) == 0
    rows = [json.loads(line) for f in sorted(os.listdir(out)) if f.endswith(".json")
            for line in open(os.path.join(out, f))]
    assert rows and {"category", "job_count"} <= set(rows[0])


def test_a_second_process_reads_the_loaded_warehouse(tmp_path):
    import json
    import os
    import subprocess
    import sys

    from tests.conftest import data_dir

    def run(*arguments):
        done = subprocess.run([sys.executable, "-m", "talentlake", *arguments, "--lake", f"{tmp_path}/lake", "--format", "json",
                               "--shuffle-partitions", "4"], capture_output=True, text=True, timeout=300, env=os.environ)
        assert done.returncode == 0, done.stderr[-2000:]

    def lines(folder):
        return [json.loads(line) for path in folder.glob("*.json") for line in path.read_text().splitlines()]

    run("load", "--input", data_dir("sf0.001"), "--output", f"{tmp_path}/loaded")
    run("show", "dim_company", "--output", f"{tmp_path}/companies")
    counts = {row["table_name"]: row["row_count"] for row in lines(tmp_path / "loaded")}
    assert len(lines(tmp_path / "companies")) == counts["dim_company"] > 0
