"""sourcehealth: incremental ingestion and data-quality monitoring as Spark DataFrame jobs.

The package is organised by what each part does:

* ``functions`` - column expressions: datetime-text validation, canonical values, fingerprints.
* ``sources``   - typed readers for the source table and the monitoring stores, window scans, JDBC.
* ``operators`` - DataFrame -> DataFrame jobs: profiles, quality rules, schema checks, marts, alerts.
* ``plans``     - multi-step jobs that write stores: the incremental batch, replays, resumes, reports.
* ``streaming`` - the continuous ingest built on Structured Streaming.
"""

__version__ = "0.1.0"
