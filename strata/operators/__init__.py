"""General table operators: current version per key, keyed upserts with
insert and update counts, change capture between two instants and value
distributions.  They take keys and columns as arguments and work on any
table."""
