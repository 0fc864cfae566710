"""Structured Streaming jobs: landing files into bronze, keeping silver and the
monthly KPI current from the landing stream, and monitoring landing volume.

Every query checkpoints its progress in the shared folder, so a restart
resumes without losing or repeating rows, and every micro-batch sink is
idempotent, so a micro-batch replayed after a failure changes nothing.
"""
