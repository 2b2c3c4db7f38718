"""millstone: machine-learning data work on Spark DataFrames.

The package turns raw deliveries (tick files, card transactions, reviews,
question pairs, forum dumps, novels, point dumps, ledger blocks and a
watched folder of transaction lines) into cleaned tables, features,
fitted models, metrics and Markov transition graphs.  Every job is a
DataFrame plan, so Catalyst prunes columns, pushes filters into the
scan and partial-aggregates before each shuffle.

Layout:
    functions/  column expressions (hash splits, number parsing, text
                normalisation, vector arithmetic)
    sources/    readers and writers for the raw formats
    operators/  reusable DataFrame -> DataFrame steps
    plans/      end-to-end jobs over a folder of tables
    streaming/  Structured Streaming jobs
"""

from millstone.session import build_session, load_table, work_dir

__all__ = ["build_session", "load_table", "work_dir"]
