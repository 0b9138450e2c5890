"""Structured Streaming jobs that process the input tables incrementally as new files arrive.

By default, each job processes all available data, stops and returns its stored result. Restarting with the
same ``output`` resumes from the checkpoint. Set ``interval`` (e.g. ``"1 minute"``) to keep the job running on
a processing-time trigger, and ``files_per_batch`` to limit the micro-batch size.
"""
