"""Idempotent sinks that tolerate batch replays and mid-write failures."""
