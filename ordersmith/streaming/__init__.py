"""The cleaning job as a Structured Streaming query."""
