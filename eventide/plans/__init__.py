"""End-to-end jobs.  Each public ``*_query(spark, root)`` reads the tables under
``root`` and returns the job's result as a DataFrame; ``run_*`` functions take
source and sink locations and write their outputs."""
