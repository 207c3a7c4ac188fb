"""Fault injection between a streaming trigger's writes and its commit."""

import pytest
from pyspark.errors import StreamingQueryException


def crash_after_trigger(job, source, failing_trigger_id):
    """Drain the source, failing after the given trigger writes its output but before it commits."""
    original_process = job.process

    def process_then_fail(batch_df, trigger_id):
        original_process(batch_df, trigger_id)
        if trigger_id == failing_trigger_id:
            raise RuntimeError("simulated crash")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.drain(source)
