from __future__ import annotations

from riskline.plans import profiling


def test_quartiles_keep_no_column_in_one_buffer(spark, root):
    """A percentile aggregate holds all distinct values of a column in the memory of one task."""
    for job in (profiling.box_stats, profiling.summary_statistics):
        assert "percentile(" not in job(spark, root)._jdf.queryExecution().toString()
