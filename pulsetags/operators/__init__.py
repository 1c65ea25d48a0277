"""DataFrame -> DataFrame operators that work on tables and on streams."""
