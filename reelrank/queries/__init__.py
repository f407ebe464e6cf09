"""Predefined queries. Each takes a SparkSession and a directory of source tables, and returns one DataFrame.

Queries run the library's jobs and operators with default settings. Job output is written to a new path in the shared
checkpoint directory; to choose the path, call the job in ``reelrank.plans`` or ``reelrank.streaming`` directly.
"""
