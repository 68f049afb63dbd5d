"""DataFrame-to-DataFrame operators: decoding, relational, keyed-table, statistics, models, graphs."""
