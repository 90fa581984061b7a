"""Command-line interface for the training-data queries: `python -m gaugehouse.llm QUERY DATA_DIR [options]`."""

import inspect
import sys

from gaugehouse.__main__ import main
from gaugehouse.llm import queries

FUNCTIONS = inspect.getmembers(queries, inspect.isfunction)
QUERIES = {
    name: function
    for name, function in FUNCTIONS
    if function.__module__ == queries.__name__
}

if __name__ == "__main__":
    sys.exit(main(offered=QUERIES))
