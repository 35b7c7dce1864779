"""tubewise: Spark-native processing of diffusion-furnace telemetry.

Wide JSON machine snapshots become typed per-tube readings; run-counter
changes become transitions and cycle times; results are kept as keyed cell
tables, files or message streams, in batch and in Structured Streaming.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst plans, prunes and pushes down across them.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
