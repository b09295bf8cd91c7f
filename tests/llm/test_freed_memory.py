"""Tests that long-running jobs release the memory freed by completed steps."""

from larder.llm import tables


def test_stage_releases_freed_jvm_memory(spark, monkeypatch):
    results, release = [], tables.release_freed_memory
    monkeypatch.setattr(
        tables, "release_freed_memory", lambda s: results.append(release(s))
    )
    assert tables.stage(spark.range(3)).count() == 3
    assert len(results) == 1 and results[0] is not None
