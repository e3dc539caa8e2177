"""Jobs and reports, organized by domain.

Each module contains DataFrame transformations and entry points that take a SparkSession and the data
directory. Entry points that write also take `output_dir`; if it is omitted, they do a trial run
that writes to a new directory under `spark.checkpoint.dir`.
"""
