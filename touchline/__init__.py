"""touchline: football tracking analytics on Apache Spark.

Batch and streaming DataFrame jobs that turn 25 Hz player and ball positions
into zone events, possession events and kinematics, for any number of matches.

Subpackages:

* ``sources``   - typed readers for the archive, the live keyed-JSON feed,
                  match property files and the metadata changelogs; sinks.
* ``functions`` - column expressions (geometry, keys, time parsing/formatting).
* ``operators`` - DataFrame -> DataFrame operators (zones, kinematics, as-of
                  lookups, possession, track analytics).
* ``plans``     - end-to-end jobs that read a folder of tables and return or
                  write results.
* ``streaming`` - Structured Streaming twins of the batch operators.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
