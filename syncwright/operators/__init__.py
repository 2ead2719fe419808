"""DataFrame-to-DataFrame operators: relational helpers, aggregates, slot packing, top-k, set
operations, sync and schema comparison."""
