"""JDBC option building (no database is contacted)."""

import pytest

from talentlake.sources import jdbc


def test_partitioned_read_options():
    opts = jdbc.read_options("jdbc:x", "fact_jobs", "job_id", 1, 1000, 4)
    assert opts["partitionColumn"] == "job_id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("1", "1000", "4")


def test_partitioned_read_needs_bounds():
    with pytest.raises(ValueError):
        jdbc.read_options("jdbc:x", "fact_jobs", "job_id")


def test_replace_truncates():
    opts = jdbc.write_options("jdbc:x", "github_event_type_stats", truncate=True, cascade=True)
    assert opts["truncate"] == "true" and opts["cascadeTruncate"] == "true"
