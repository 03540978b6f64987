"""Jobs that read stored tables and write results, and the named queries over them."""
