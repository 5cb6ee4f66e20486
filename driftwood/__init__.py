"""driftwood: streaming ingestion, running aggregates and change-data pipelines on Spark.

Every transform is a plain DataFrame -> DataFrame function that works on batch and
streaming input alike; readers and writers move topic, text, database and table data
in and out; the jobs in ``driftwood.plans`` compose them end to end.
"""

__version__ = "0.1.0"
