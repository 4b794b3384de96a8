"""geolake: a PySpark engine for a GPS-ping data lake.

Landed ZIP archives of JSON Lines pings are checked against their manifests,
rejects are quarantined with alerts, good archives are extracted and curated
into Parquet partitioned by region and event time, and per-intersection
heatmaps are built in a way that survives heavily skewed keys. Key-service
access logs and secret-rotation logs are audited against rule tables.

Every job is a composition of DataFrame operators; see the sub-packages
``functions`` (column expressions), ``sources`` (readers), ``sinks``
(writers), ``operators`` (DataFrame -> DataFrame steps), ``plans`` (whole
jobs over a folder of tables) and ``streaming`` (the same jobs on streams).
"""

__version__ = "0.1.0"
