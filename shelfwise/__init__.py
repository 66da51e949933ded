"""shelfwise: a Spark-native book catalog built from crawled shop listings.

The library validates ISBNs, merges shop listings into one record per book by
source priority, quarantines listings with bad ISBNs and reapplies approved
corrections, keeps barcodes and covers, answers ranked fuzzy searches and bulk
code lookups, and folds crawler messages into crawl-job state and reports.
Every operator is a function from DataFrames to DataFrames; whole jobs that
read and write table folders live in ``shelfwise.plans``.
"""

__all__ = ["schemas"]
