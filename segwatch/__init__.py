"""Average-speed enforcement on Spark.

Two roadside sensors report every vehicle they see. This package decodes the
detection messages, pairs each entry with the same plate's exits, derives the
average speed over the segment, flags violations and assigns fines, counts
traffic in tumbling windows, and turns the published results into dashboard
figures, reports and exports. The same DataFrame operators serve historical
tables (batch) and live topics (Structured Streaming).
"""

from segwatch.config import FineBand, Segment, StreamSettings, DEFAULT_SEGMENT

__all__ = ["FineBand", "Segment", "StreamSettings", "DEFAULT_SEGMENT"]
