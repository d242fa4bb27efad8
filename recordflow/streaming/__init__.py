"""Structured Streaming jobs.

Each job takes a streaming DataFrame and checkpoints under the endpoints' base location. By default it processes
all available data and stops. Given a trigger interval, such as "30 seconds", it keeps running.
"""
