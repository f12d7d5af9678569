"""Structured Streaming jobs that incrementally update stored tables as files arrive.

None of the jobs sets a watermark: trips arrive weeks late, and one bad timestamp could advance a
watermark by years. Instead, state is kept small through aggregation or stored in lake tables.

Each job returns a ``DataStreamWriter`` with its checkpoint in the lake. Start it with any trigger,
or pass it to ``runner.run_available_now``. Replaying a batch after a restart is idempotent.
"""
