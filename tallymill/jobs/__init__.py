"""Batch jobs from files to files or stored tables. Each takes a session and paths and returns a ``JobResult``.

Every job quarantines invalid lines, or fails on them if ``strict``, and publishes its output atomically.
"""
