"""Structured Streaming jobs with a common interface to start, preview, stop and resume; see `job.StreamJob`."""
