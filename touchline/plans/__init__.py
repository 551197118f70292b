"""End-to-end jobs over a folder of input tables.

Every public function here takes ``(spark, root)``, where ``root`` is the
folder holding the tables (``tracking_samples``, ``feed_records``,
``match_properties``, ``match_log``, ``roster_log``, ``archive_files``), and
returns a DataFrame.
"""
