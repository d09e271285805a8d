"""fluwatch: public-health surveillance ETL on Apache Spark.

Landed feeds of weekly influenza-like-illness (ILI) rates and daily hospital
capacity are cleaned into curated tables, checked, loaded into a reloadable
star schema and summarised for analysts and dashboards.  Every step is a
DataFrame or Spark SQL job, so the same code runs on a laptop and a cluster.

Layout:

* ``functions``  column expressions: lenient number and date parsing, code
  normalisation, epiweek calendars, rounding, bed utilization.
* ``sources``    reading the landed feeds: snapshots, API envelopes, CSV.
* ``sinks``      writing: CSV exports and samples, landing snapshots, JDBC.
* ``operators``  DataFrame -> DataFrame steps: cleaning, curation, quality
  checks, reports, snapshot comparisons and the warehouse model.
* ``plans``      runnable jobs that wire sources, operators and sinks.
* ``streaming``  incremental curation with Structured Streaming.
"""

__version__ = "0.1.0"
