"""Batch jobs that combine operators with sources, sinks, quarantine handling and restart logic."""
