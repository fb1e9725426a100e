"""Data sources: files, tables, message topics, workbooks and folder trees."""

from pyspark import cloudpickle

from smeltery.functions import cells, names
from smeltery.sources import excel, file_access, patterns, sheet_pages, xlsx

# Pickle the modules used in tasks by value, so executors do not need this package installed.
for _module in (cells, names, excel, file_access, patterns, sheet_pages, xlsx):
    cloudpickle.register_pickle_by_value(_module)
