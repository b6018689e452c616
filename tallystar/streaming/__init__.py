"""Structured Streaming jobs that keep stored tables current as source files arrive.

Rows can be months late and must still count, so no job sets a watermark. Every write carries its
micro-batch's number, which makes a batch that is replayed after a stop take effect only once.
"""
