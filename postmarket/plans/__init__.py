"""Named queries ``(spark, data_dir) -> DataFrame`` and end-to-end jobs.

``data_dir`` is a folder of ``<table>.parquet`` inputs. Modules: ``weekly``
(rollups, labels, feature tables), ``daily`` (engagement against the mean and
same-day market moves), ``posts`` (listings, numbering, date rules),
``seasonal`` (ISO week tables, coverage), ``studies`` (market studies), ``quality`` (data checks), ``ingest``
(CSV export lines, pooled accounts), ``jobs`` (writing jobs), ``classifier``
(weekly classifier), ``refresh`` (incremental upkeep of stored outputs).
"""
