"""Structured Streaming jobs that update tables incrementally as data arrives.

Each job reads one table in ``data_dir`` as a file stream and writes its tables and checkpoint to
``out_dir``. By default it processes all available data, then stops and returns its result; with
``follow`` it runs continuously. Rerunning with the same ``out_dir`` resumes from the checkpoint
with exactly-once results. Late data is always accepted, so there are no watermarks.
"""
