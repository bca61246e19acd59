"""Structured Streaming jobs that update tables incrementally as order lines arrive.

Each job has a function that returns a configured ``DataStreamWriter`` and one that reads its result.
Start the writer with any trigger, or pass it to ``run_until_caught_up``. No job sets a watermark, because lines can
arrive months late and must still be processed. Replaying a micro-batch after a restart is idempotent.
"""
