"""Jobs that incrementally update stored tables as source rows arrive.

Each run processes all new data, writes the results under ``store_dir`` and stops. The next run with
the same folder and the same ``as_of`` resumes from there, even after a crash. Rows may arrive
arbitrarily late, so no watermarks are used. State that grows with the number of restaurants lives
in Spark's state store; state that grows with the number of sessions lives in Parquet.
"""
