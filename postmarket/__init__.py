"""Relate companies' social-media engagement to the movement of their stock.

The package reads Instagram, Twitter and TikTok post exports together with daily
stock bars, rolls them up into weekly feature tables labelled with large price
moves and above-average volume, matches unusually popular posts to the same
day's market activity, and trains a small per-company classifier on the weekly
features. Every job is a Spark DataFrame plan keyed by ``company``, so one run
serves any number of companies.

Layout:

* ``sources``   -- declared-schema table reads, CSV/JSON scans and sinks, CSV export parsing
* ``functions`` -- column expressions: post days, week keys, market moves, flags
* ``operators`` -- DataFrame -> DataFrame building blocks (posts, market, daily, features, quality, model)
* ``plans``     -- named queries and end-to-end jobs over a folder of tables
* ``streaming`` -- Structured Streaming intake of collected posts
"""

__all__ = ["session"]
