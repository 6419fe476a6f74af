"""Jobs: each reads the raw tables under a data folder and returns one result table.

Every job is a function ``job(spark, data_dir)``; the modules group them by the
source they mainly work on.
"""
