"""Live jobs on Structured Streaming: the pair, violation and window-count
streams, the dashboard feed, and the service that runs them together.

Every query takes a streaming DataFrame of topic messages (from Kafka or from
files with the same columns) and writes to a sink with its own checkpoint, so
it resumes source offsets and state after a stop.
"""
