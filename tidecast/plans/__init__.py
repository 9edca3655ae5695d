"""End-to-end jobs. Each public function takes ``(spark, location)``, where
``location`` is the folder holding the raw tables, and returns a DataFrame.

Intermediate stages that several jobs share (the raw and processed daily
tables, the article table, the modelling table) are written once to the
stage store under ``spark.checkpoint.dir`` and read back, which also cuts
their lineage.
"""
