"""Send payloads to the target system from Spark tasks and record the delivery results."""
