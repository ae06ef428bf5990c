"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write output
also take ``out_dir``; reusing the same directory reruns or resumes the job.
"""
