"""PySpark jobs that clean, reconcile and analyse river-gauge time series.

``functions``  column expressions
``operators``  DataFrame transformations
``models``     estimators that are fitted to the readings
``sources``    the gauge service, landed files and stored tables
``plans``      batch jobs that connect operators to storage
``streaming``  Structured Streaming jobs that keep the same tables up to date
``queries``    predefined queries over a directory of input tables
"""

__version__ = "0.1.0"
