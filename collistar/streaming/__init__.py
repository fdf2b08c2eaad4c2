"""Structured Streaming: staging and monthly totals kept current from sync runs."""
