"""Jobs and reports built from the functions, operators and sources.

* ``star``, ``star_reports``, ``star_quality``, ``star_load`` -- the star model from weekly
  export rows, its reports, quality views and the validated publishing job;
* ``incremental`` -- file-by-file appends to the star and a merged animal dimension;
* ``aligned`` -- the wide outcomes table with a row-aligned star, and its reports;
* ``snapshot`` -- the daily snapshot star from the JSON feed;
* ``exports``, ``flat`` -- raw CSV ingest and the flat CSV job;
* ``arrival`` -- how late rows reach the exports;
* ``change_points`` -- weeks in which a site's counts shift;
* ``cube`` -- counts at every level of detail;
* ``normalize`` -- third normal form.

Each ``*_sql`` module holds plain SQL statements of the same results, used by the tests.
"""
