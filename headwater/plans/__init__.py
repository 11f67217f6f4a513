"""Job entry points: ``(spark, data_dir) -> DataFrame`` functions over a directory of input tables.

Plans that write data also accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
