"""salesflow: sales ETL and dimensional modelling as Spark DataFrame jobs.

The package is a library of plain ``DataFrame -> DataFrame`` operators
(``salesflow.operators``), scalar column builders (``salesflow.functions``),
readers and writers (``salesflow.sources``, ``salesflow.sinks``), end-to-end
batch jobs (``salesflow.plans``) and Structured Streaming jobs
(``salesflow.streaming``).  Every job takes the caller's ``SparkSession``
and the folder that holds the raw tables; nothing is collected to the
Spark driver except small scalars and row counts.
"""

__version__ = "0.1.0"
