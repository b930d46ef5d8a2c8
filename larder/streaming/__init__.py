"""Structured Streaming jobs: each layer streams from the stored table before it.

feed --(bronze)--> bronze --(quarantine)--> quarantine
                         \\--(clean)-------> clean --(stock)--> stock snapshots
                                                  \\--(dimension)--> dimension snapshots

Every sink has its own checkpoint, so a job can be stopped and restarted at
any time and resumes where it left off without losing or repeating rows.
"""
