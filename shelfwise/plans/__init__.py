"""Jobs: read a folder of tables, run the operators, write and return results."""
