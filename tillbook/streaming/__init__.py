"""Structured Streaming jobs that update published tables as source files arrive.

Each job takes `Sources`, a target folder and a `Pace`, starts its queries and returns a
`StreamingTable`. A job restarted with the same target folder resumes from its checkpoint.
"""
