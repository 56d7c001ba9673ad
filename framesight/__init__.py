"""framesight: video-frame analytics on Spark.

Frames arrive as Kafka-style records carrying JSON envelopes (or as rows of an
image source).  The package decodes and validates them, converts them to
grayscale, equalizes their contrast, finds faces with a boosted Haar cascade
read from a model table, and produces counts, boxes, crops, annotated frames,
PNG snapshots and fleet-health reports.  Every step is a DataFrame-to-DataFrame
function, so the same code serves batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
