"""Run one named query and write its result as Parquet.

    python -m quotelake QUERY TABLES_FOLDER OUTPUT_PATH [--master local[*]]

TABLES_FOLDER holds payloads.parquet, market_snapshots.parquet,
price_history.parquet and watchlist.parquet.
"""

from __future__ import annotations

import argparse
import inspect

from quotelake.plans import queries
from quotelake.session import build_session

QUERIES = {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
           if fn.__module__ == queries.__name__ and not name.startswith("_")
           and list(inspect.signature(fn).parameters) == ["spark", "folder"]}


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("tables_folder")
    parser.add_argument("output_path")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(args.master)
    QUERIES[args.query](spark, args.tables_folder).write.mode("overwrite").parquet(
        args.output_path)


if __name__ == "__main__":
    main()
