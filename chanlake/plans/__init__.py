"""Warehouse jobs over a folder of input tables.

Each job takes (spark, tables_dir), where tables_dir holds the inputs as
'<name>.parquet', and returns a DataFrame.  Jobs that write (loads, the
star build, exports, streams) write below the session's shared checkpoint
folder and return what they wrote, read back.
"""
