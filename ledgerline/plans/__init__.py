"""Jobs: read the input tables, compose operators, and write loads."""
