"""streamlens: log and event analytics on Spark DataFrames and Structured Streaming.

The library turns raw message-topic rows (application logs, config records,
host metrics), behavior CSV lines and free text lines into decoded tables,
error-burst alerts, running counts and sink payloads.  Every operator is a
plain ``DataFrame -> DataFrame`` function that works on batch input, and most
also on streaming input; jobs in :mod:`streamlens.plans` and
:mod:`streamlens.streaming` assemble them.
"""

__version__ = "0.1.0"
