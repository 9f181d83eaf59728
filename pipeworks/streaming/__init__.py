"""Structured Streaming sources, sinks and stateful operators, with helpers to run, replay and monitor queries."""
