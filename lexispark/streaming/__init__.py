"""Structured Streaming jobs that keep two analyses current as files arrive.

``reviews``: valid reviews and mean score per restaurant and month, where a
newer scrape of a review replaces its older one.  ``news``: non-stop word
counts per company and day, where a refetched article counts once.  Both
keep keyed state, write one delta folder per micro-batch, and resume from
their checkpoint.
"""
