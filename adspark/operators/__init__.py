"""Generic DataFrame operators: batches, range replacement, explodes, merges."""
