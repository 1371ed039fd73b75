"""End-to-end jobs that read input paths and write to an output directory. Each is a ``shelfrank`` subcommand.

A job writes its outputs as Parquet directories and returns its main result. Rerunning an interrupted job
with the same arguments resumes it and produces the same output.
"""
