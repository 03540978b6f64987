"""Text-corpus operators: sharding, filtering, de-duplication, tokenizing, archives.

Each module holds one operator on DataFrames; `queries` applies them to a
folder of tables."""
