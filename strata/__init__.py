"""strata: a Spark-native loader and auditor for a brokerage data warehouse.

The package turns raw brokerage feeds (fixed-width company postings, nested
customer-management actions, trade, cash, holding, watch and market feeds and
their change batches) into a star schema of versioned dimensions and facts,
applies change batches to it, and audits the result.

Layout:
    functions/  column expressions: cleansing, phone formatting, date keys, tags
    operators/  reusable DataFrame operators (surrogate keys, versioning,
                point-in-time joins, running and rolling measures, change merges)
    sources/    feed readers, fixed-width and nested parsers, contracts, the
                parquet table store with its commit log
    plans/      warehouse jobs: historical load, change batches, alerts,
                validation counts, audits and reports
    streaming/  Structured Streaming versions of the trade, cash, watch and
                market jobs
"""

__version__ = "0.1.0"
