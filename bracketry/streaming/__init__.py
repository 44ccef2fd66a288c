"""Structured Streaming jobs that keep the main tables current as files arrive."""
