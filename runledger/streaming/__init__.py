"""Structured Streaming jobs: the publisher, the consumer and the monitors that subscribe to the topic."""
