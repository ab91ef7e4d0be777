"""chanlake: a PySpark warehouse for public pharmacy and cosmetics channel messages.

The library lands scraped channel messages in a JSON lake, loads them into an
append-only raw table, builds a star schema (staged messages, channel and date
dimensions, message fact), enriches the channel photos with object-detector
output, validates every table with data-quality checks and answers the
analytical questions asked of the warehouse.  Every step is a DataFrame
function, so Catalyst plans and Spark distributes all of the work.
"""

__version__ = "0.1.0"
