"""DataFrame-to-DataFrame ledger operators, each built from Spark built-ins."""
