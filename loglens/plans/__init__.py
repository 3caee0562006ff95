"""Whole jobs over a folder of warehouse tables, each a function of ``(spark, tables_dir)``.

Modules: ``tasks`` (the analysis reports and report runs), ``selections``
(record-level jobs), ``profiles`` (volume profiles), ``quality``,
``timeline``, ``text_mining``, ``runs`` (run bookkeeping and saved reports),
``settings``, ``generated`` (synthetic logs), ``store`` (line store and
archive), ``metrics``, ``hot_spots``, ``merging``, ``thinning`` and ``models`` (MLlib jobs). ``catalog.JOBS`` maps names to jobs.
"""
