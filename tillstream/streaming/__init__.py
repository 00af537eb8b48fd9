"""Structured Streaming jobs: the order processor, the stream analytics and the SQL layer.

Each job reads a folder of log files as a stream, keeps its progress and state in a
checkpoint, and writes outputs that are safe to replay: a micro-batch always rewrites the
same folder, named by its batch id.  Run them continuously, or with
``trigger(availableNow=True)`` to process what has arrived and stop; a later run resumes
from the checkpoint.
"""
