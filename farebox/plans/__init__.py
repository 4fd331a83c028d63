"""Transit data jobs.

Each package contains DataFrame transformation modules and a ``jobs`` module that runs them on a directory
of input tables. A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take a
``target`` database, which defaults to a new scratch database in the shared folder.

Each ``.sql`` file is an independent reference query used to test the job of the same name.
"""
