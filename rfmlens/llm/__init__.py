"""Operators that prepare text for training language models, and the queries that run them.

Nothing outside this folder imports it.
"""
