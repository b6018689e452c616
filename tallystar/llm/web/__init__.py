"""Archiving, archive auditing and main-text extraction for crawled pages."""
