"""Named queries. Each module holds DataFrame functions and ``run_*`` runners of ``(spark, folder)``."""
