"""polylabel: multi-label classification of titled records on Spark.

The library turns raw list dumps (plot summaries, keyword lists, cast lists
and genre lists) into tables, builds hashed TF-IDF and tag features, trains a
linear SVM for every (view, label) pair with a fixed gradient recurrence,
combines the views' votes and reports per-label errors, exact-match accuracy
and totals.  Iteration sweeps, view ablations, encoding comparisons and the
analysis of archived run reports are ordinary DataFrame jobs.

Everything is expressed with the DataFrame API: functions take and return
DataFrames, label / view / iteration are grouping keys rather than driver
loops, and column names are parameters where it matters.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
