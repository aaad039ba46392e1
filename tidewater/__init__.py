"""tidewater: event analytics on Spark.

Readers and writers live in ``tidewater.sources``, column expressions in
``tidewater.functions``, DataFrame operators in ``tidewater.operators``,
Structured Streaming jobs in ``tidewater.streaming`` and ready-made jobs
over the project's tables in ``tidewater.plans``.
"""

__version__ = "0.1.0"
