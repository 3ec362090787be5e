"""tradelake: Spark jobs that turn raw landed trade lines into a clean layer,
weekly marts, reports and data-quality metrics.

Sub-packages:

* ``functions``  - column expressions (missing markers, trimming, parsing,
  week anchors, cashflow, labels).
* ``sources``    - readers and writers for raw trade files and tables.
* ``operators``  - DataFrame -> DataFrame transforms (cleaning, validation,
  aggregation, reports, profiling, monitoring).
* ``plans``      - end-to-end jobs that read a folder of tables and write or
  return results (batch job, layered tables, incremental refresh).
* ``streaming``  - Structured Streaming versions of the cleaning, quarantine,
  weekly aggregate and top-clients jobs.
"""

__version__ = "0.1.0"
