"""pulseboard: weekly team pulse-survey analytics as Spark DataFrame jobs.

Subpackages: ``functions`` (column expressions), ``sources`` (schemas, readers,
CSV export), ``operators`` (DataFrame operators), ``plans`` (jobs over a folder
of tables) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
