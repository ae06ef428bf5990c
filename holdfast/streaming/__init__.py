"""Structured Streaming jobs.

Every job takes ``(spark, data_dir, out_dir)``, incrementally processes new input files and returns
its output table. Rerunning a job with the same ``out_dir`` resumes from its checkpoint.
"""
